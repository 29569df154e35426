"""Ad hoc SQL over the log, using bound parameters instead of string interpolation."""

from pyspark.sql import DataFrame

from talkmill.operators.days import with_log_date

# The string range on created_time repeats the log_date predicate so it can be pushed to the scan.
USERS_OF_DAY_SQL = """
    SELECT DISTINCT sender_id
    FROM {log}
    WHERE created_time >= string(:day) AND created_time < string(:day + 1)
      AND log_date = :day AND sender_id != ''
"""


def query_log(log: DataFrame, statement: str, **params) -> DataFrame:
    """Run `statement`, where ``{log}`` refers to the log and ``:name`` is bound from `params`.

    The log, with ``log_date`` added, is exposed as a temporary view that is dropped once the
    statement is resolved. Escape literal braces by doubling them. Errors propagate to the caller.
    """
    return log.sparkSession.sql(statement, args=params, log=with_log_date(log))

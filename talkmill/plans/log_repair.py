"""Repair duplicates, unparsed timestamps and missing chat columns left by earlier loads.

A repair never modifies the source log. It writes a copy with an audit column that records what
happened to each row, so that the result can be inspected before switching over to it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from talkmill.functions.times import (
    parse_export_time,
    parse_stored_time,
    format_stored_time,
)
from talkmill.operators.days import LOG_DATE, with_log_date
from talkmill.operators.dedup import first_delivered
from talkmill.operators.lookup import (
    find_hot_keys,
    get_prefilter_complement,
    lookup_join,
    prefilter_by_keys,
)
from talkmill.runtime import materialize
from talkmill.schemas import CHAT_COLUMNS, TIME_COLUMNS, quoted
from talkmill.tables.batches import BatchTable
from talkmill.tables.history import RunHistory
from talkmill.tables.warehouse import Table, Warehouse, write_partitioned

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """The stored rows of the repaired copy, and the repair's metrics."""

    rows: DataFrame
    counts: dict[str, int]


def remove_duplicates(
    log: DataFrame, warehouse: Warehouse, target: str
) -> RepairResult:
    """Deduplicate the log by id, recording each id's original row count in ``copies``.

    The log is insert-only, so the oldest version is kept: the row with the earliest valid
    ``last_updated_time``. Ties are broken by all columns in order, nulls last. Duplicate ids are
    found first, so that only their rows are shuffled, after map-side aggregation.
    """
    log = log.drop("copies")
    duplicate_ids = materialize(
        log.groupBy("id").count().filter("count > 1").select("id")
    )
    prefilter_args = log, "id", duplicate_ids, duplicate_ids.count()
    sort_keys = {"_valid_time": parse_stored_time("last_updated_time")}
    sort_keys |= {name: col(quoted(name)) for name in log.columns if name != "id"}
    fields = [
        field
        for name in sort_keys
        for field in (
            f"{quoted(name)} IS NULL AS {quoted('_no_' + name)}",
            quoted(name),
        )
    ]
    deduplicated = (
        prefilter_by_keys(*prefilter_args)
        .withColumn("_valid_time", sort_keys["_valid_time"])
        .groupBy("id")
        .agg(
            expr(f"min(struct({', '.join(fields)})) AS _kept"),
            F.count("*").alias("copies"),
        )
        .select("id", "_kept.*", "copies")
    )
    unique_rows = get_prefilter_complement(*prefilter_args).selectExpr(
        "*", "1L AS copies"
    )
    rows = unique_rows.union(deduplicated.select(*map(quoted, log.columns), "copies"))
    counts = {"kept_rows": F.count("*"), "removed_rows": F.sum("copies") - F.count("*")}
    return _write_repaired_copy("remove_duplicates", rows, counts, warehouse, target)


def repair_times(log: DataFrame, warehouse: Warehouse, target: str) -> RepairResult:
    """Normalize timestamps still in export format; unparseable ones become null. Adds ``changed``."""
    original_columns = {f"_old_{name}": col(name) for name in TIME_COLUMNS}
    repaired_columns = {
        name: when(parse_stored_time(name).isNotNull(), col(name)).otherwise(
            format_stored_time(parse_export_time(name))
        )
        for name in TIME_COLUMNS
    }
    changed_sql = " OR ".join(f"NOT {name} <=> _old_{name}" for name in TIME_COLUMNS)
    rows = log.withColumns(original_columns | repaired_columns).withColumn(
        "changed", expr(changed_sql)
    )
    counts = {"changed_rows": count_if("changed")} | {
        f"{name}_became_null": expr(
            f"count_if({name} IS NULL AND _old_{name} IS NOT NULL)"
        )
        for name in TIME_COLUMNS
    }
    return _write_repaired_copy(
        "repair_times", rows, counts, warehouse, target, unstored=list(original_columns)
    )


def backfill_chat_columns(
    log: DataFrame, chats: DataFrame, warehouse: Warehouse, target: str
) -> RepairResult:
    """Backfill rows whose chat columns are all null from the referenced chat. Adds ``repaired``.

    Only those rows, a small fraction of the log, go through the join.
    """
    log = log.drop("repaired")
    is_missing_chat = expr(" AND ".join(f"{name} IS NULL" for name in CHAT_COLUMNS))
    is_repairable = is_missing_chat & col("id_chatlog").isNotNull()
    rows_to_backfill = log.filter(is_repairable).drop(*CHAT_COLUMNS)
    unique_chats = first_delivered(chats).selectExpr(
        "id AS id_chatlog", *CHAT_COLUMNS, "true AS repaired"
    )
    # A null sender is a good enough proxy for finding hot keys, and avoids scanning text columns.
    hot_keys = find_hot_keys(log.filter("sender_id IS NULL"), "id_chatlog")
    backfilled = lookup_join(rows_to_backfill, unique_chats, "id_chatlog", hot_keys)
    rows = log.filter(~is_repairable).unionByName(backfilled, allowMissingColumns=True)
    counts = {
        "repaired_rows": count_if("repaired"),
        "rows_without_chat": count_if(is_missing_chat & ~col("repaired")),
    }
    return _write_repaired_copy(
        "backfill_chats", rows.fillna(False, "repaired"), counts, warehouse, target
    )


def partition_by_day(log: DataFrame, warehouse: Warehouse, target: str) -> Table:
    """Write the log partitioned by ``log_date``; rows with a null date get their own partition.

    This enables partition pruning for `filter_by_days` and the nightly tasks. Rerunning overwrites
    only the partitions being written.
    """
    return write_partitioned(warehouse, target, with_log_date(log), LOG_DATE)


def _write_repaired_copy(
    task: str,
    rows: DataFrame,
    counts: dict[str, Column],
    warehouse: Warehouse,
    target: str,
    unstored: list[str] | None = None,
) -> RepairResult:
    output = BatchTable(warehouse, target)
    observation = Observation()
    with RunHistory(warehouse).attempt(f"log_{task}", target) as metrics:
        observed = rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
        output.write(observed.drop(*unstored or []), "repaired")
        metrics.update({name: count or 0 for name, count in observation.get.items()})
    _logger.info("%s into %s: %s", task, output.table.name, metrics)
    return RepairResult(output.read(), metrics)

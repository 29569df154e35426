"""Train/test splitting and term feature extraction for the message models."""

from datetime import date

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from talkmill.functions.text import words
from talkmill.operators.days import filter_valid_dates

# Pass as ``maxIter`` so that training stops only at the convergence tolerance.
UNLIMITED_ITERATIONS = 2**31 - 1


def split_by_day(log: DataFrame, test_start_date: date) -> tuple[DataFrame, DataFrame]:
    """Split non-empty messages with valid dates into train and test sets at `test_start_date`."""
    messages = filter_valid_dates(log.filter("message_text != ''"))
    is_train = col("created_time") < test_start_date.isoformat()
    return messages.filter(is_train), messages.filter(~is_train)


def with_terms(messages: DataFrame) -> DataFrame:
    """Add ``terms``: the message's distinct words plus a term for their bucketed count.

    The extra term distinguishes short from long messages and ensures ``terms`` is never empty.
    """
    length_term = "'#words:' || string(int(log2(size(terms) + 1)))"
    tokenised_df = messages.withColumn("terms", words("message_text"))
    return tokenised_df.withColumn("terms", expr(f"array_append(terms, {length_term})"))


def build_term_feature_stages(max_features: int) -> list[Transformer | Estimator]:
    """Build pipeline stages that vectorise all ``terms`` into at most `max_features` ``features``.

    Feature hashing bounds the model size however large the vocabulary grows. The hash buckets in
    use are then indexed densely, so that a small vocabulary gives a small model.
    """
    hash_expr = f"transform(terms, term -> string(pmod(xxhash64(term), {max_features:d}))) AS slots"
    return [
        SQLTransformer(statement=f"SELECT *, {hash_expr} FROM __THIS__"),
        CountVectorizer(inputCol="slots", outputCol="features", vocabSize=max_features),
    ]

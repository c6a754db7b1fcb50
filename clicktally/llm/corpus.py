"""Helpers for reading document tables and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.session import set_defaults
from clicktally.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings.

    Parquet does not enforce valid UTF-8, and a single invalid byte would fail a Python task.
    """
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and ``text`` (empty if null), dropping rows with a null id."""
    return docs.select(F.col(id_column).cast("long"), text_or_empty()).filter(
        F.col(id_column).isNotNull()
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces for speed."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to decide how to partition their work."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus.

    This prevents it from being broadcast, so a small trial run uses the same plan as a full run.
    """
    return df.hint("merge")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    applied_keys = set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared workspace and clean up the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)

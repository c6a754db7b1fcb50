"""Exact deduplication with salted aggregation to handle skew, using only built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.corpus import (
    hint_shuffle_join,
    normalize_whitespace,
    stored,
    select_texts,
)
from clicktally.llm.salting import explode_salts, salt, collect_salts


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame, digest_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's minimum id), ``group_size`` (its row
    count), a ``kept`` flag and the content's ``digest``. The digest is only a blocking key. Duplicates are confirmed
    by comparing full content, so a hash collision costs time but never merges distinct texts.

    Null and empty texts form one group, and whitespace-only texts another. Duplicate input rows each count towards
    ``group_size`` and all get the same result. Texts are compared in full, regardless of length.
    """

    def add_dedup_keys(df: DataFrame) -> DataFrame:
        normalized = df.select(
            "doc_id", salt("doc_id"), normalize_whitespace("text").alias("content")
        )
        return normalized.withColumn("digest", digest_fn(F.col("content")))

    texts = select_texts(docs)
    digests = stored(add_dedup_keys(texts).drop("content"))
    # Most rows in a corpus have a unique digest and can skip the content comparison.
    dup_digests = (
        digests.groupBy("digest")
        .agg(collect_salts(), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    candidates = digests.join(
        explode_salts(dup_digests), ["digest", "salt"], "left_semi"
    ).select("doc_id")
    groups = _group_by_content(
        stored(
            add_dedup_keys(
                texts.join(hint_shuffle_join(candidates), "doc_id", "left_semi")
            )
        )
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, ["doc_id", "digest"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, unchanged and deduplicated by id and text."""
    keep_ids = hint_shuffle_join(
        find_exact_duplicates(docs).filter("kept").select("keep_id")
    )
    # The join already partitions rows by id, so dropDuplicates needs no additional shuffle.
    return docs.join(
        keep_ids, docs["doc_id"] == keep_ids["keep_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])


def _group_by_content(df: DataFrame) -> DataFrame:
    """Find each document's duplicate group in three stages, all of which include the full content in their key.

    The partial aggregate deduplicates within each task. The final aggregate merges the partial results per salt,
    which spreads a skewed group across many tasks. The window then sees at most one row per salt for each group.
    """
    salted_key = ["digest", "salt", "content"]
    salted_groups = df.groupBy(*salted_key).agg(
        F.min("doc_id").alias("winner"), F.count("*").alias("copies")
    )
    window = Window.partitionBy("digest", "content")
    group_stats = salted_groups.select(
        *salted_key,
        F.min("winner").over(window).alias("keep_id"),
        F.sum("copies").over(window).alias("group_size")
    )
    return (
        df.join(group_stats, salted_key)
        .select("doc_id", "digest", "keep_id", "group_size")
        .distinct()
    )

"""Log offset operators: committed offsets, consumer lag and gap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import floor_to
from clicktally.operators.blocked import OFFSETS_PER_BLOCK
from clicktally.sources.workspace import materialize

_CONSUMER_KEY = ["group_name", "partition_id"]
_WORD_BITS = 64


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if a rewind or null reset."""
    latest_commit = F.max(F.struct("commit_ts", "next_offset"))
    return commits.groupBy(*_CONSUMER_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def offsets_at_time(records: DataFrame, time_ms: int) -> DataFrame:
    """Return each partition's lowest offset with a timestamp at or after ``time_ms``, or its end offset if none."""
    first_offset = F.min(
        F.when(F.unix_millis("record_ts") >= time_ms, F.col("record_offset"))
    )
    return records.groupBy("partition_id").agg(
        F.coalesce(first_offset, F.max("record_offset") + 1).alias("next_offset")
    )


def min_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's minimum ``next_offset`` across consumer groups, or null if any group has none for it."""
    group_count = commits.agg(F.count_distinct("group_name")).scalar()
    agg_exprs = [
        F.min("next_offset").alias("least"),
        F.count("next_offset").alias("readers"),
    ]
    partition_stats = (
        get_latest_commits(commits).groupBy("partition_id").agg(*agg_exprs)
    )
    return partition_stats.select(
        "partition_id",
        F.when(F.col("readers") == group_count, F.col("least")).alias("next_offset"),
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the number of unread records and their time span, per consumer group and partition.

    Records dated before 1970 are counted but excluded from the time span. The log is scanned once for
    all groups: committed offsets split each partition into segments, which are aggregated and then
    accumulated in descending offset order.
    """
    committed = materialize(get_latest_commits(commits))
    boundaries = committed.groupBy("partition_id").agg(
        F.collect_set("next_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("record_offset"))
    )
    record_ms = F.when(F.unix_millis("record_ts") >= 0, F.unix_millis("record_ts"))
    segments = materialize(
        records.join(F.broadcast(boundaries), "partition_id", "left")
        .groupBy("partition_id", segment_start.alias("next_offset"))
        .agg(
            F.count("*").alias("records"),
            F.min(record_ms).alias("min_ms"),
            F.max(record_ms).alias("max_ms"),
        )
    )
    # Every group is expected to consume every log partition, so the result has a row for each pair.
    consumer_groups = committed.agg(F.collect_set("group_name")).scalar()
    expected_pairs = (
        segments.select("partition_id")
        .distinct()
        .withColumn("group_name", F.explode(consumer_groups))
    )
    unread_window = Window.partitionBy("partition_id").orderBy(
        F.desc_nulls_last("next_offset")
    )
    return (
        expected_pairs.join(committed, _CONSUMER_KEY, "full")
        .unionByName(segments, allowMissingColumns=True)
        .select(
            *_CONSUMER_KEY,
            "next_offset",
            coalesce_zero(F.sum("records").over(unread_window)).alias("unread_records"),
            (
                F.max("max_ms").over(unread_window)
                - F.min("min_ms").over(unread_window)
            ).alias("lag_ms"),
        )
        .filter(F.col("group_name").isNotNull())
    )


def find_gaps(
    records: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK * _WORD_BITS
) -> DataFrame:
    """Return the missing offset ranges between each partition's minimum and maximum offset."""
    range_start = F.col("first")
    previous_end = F.col("previous")
    ranges = _find_contiguous_ranges(records).withColumn(
        "block", floor_to(range_start, offsets_per_block)
    )
    blocks = ranges.groupBy("partition_id", "block").agg(
        F.min(range_start).alias("first"), F.max("last").alias("last")
    )
    within_blocks, between_blocks = (
        df.withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy(*keys).orderBy(range_start)),
        )
        for df, keys in (
            (ranges, ["partition_id", "block"]),
            (blocks, ["partition_id"]),
        )
    )
    return (
        within_blocks.unionByName(between_blocks)
        .filter(range_start > previous_end + 1)
        .select(
            "partition_id",
            (previous_end + 1).alias("first_missing"),
            (range_start - 1).alias("last_missing"),
            (range_start - previous_end - 1).alias("missing"),
        )
    )


def _find_contiguous_ranges(records: DataFrame) -> DataFrame:
    """Return contiguous ranges, from ``first`` to ``last``, that cover all existing offsets.

    Offsets are packed into 64-bit bitmaps, and only bitmaps with gaps are exploded into individual offsets.
    """
    offset, base, low, high = (
        F.col(name) for name in ("record_offset", "base", "low", "high")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (offset - base).cast("int")
    )
    bitmaps = (
        records.withColumn("base", floor_to(offset, _WORD_BITS))
        .groupBy("partition_id", "base")
        .agg(
            F.bit_or(bit_mask).alias("bits"),
            F.min(offset).alias("low"),
            F.max(offset).alias("high"),
        )
    )
    is_contiguous = F.bit_count("bits") == high - low + 1
    present_offsets = F.filter(
        F.sequence(low, high),
        lambda candidate: F.getbit("bits", (candidate - base).cast("int")) == 1,
    )
    return bitmaps.withColumn(
        "first",
        F.explode(F.when(is_contiguous, F.array(low)).otherwise(present_offsets)),
    ).select(
        "partition_id",
        "first",
        F.when(is_contiguous, high).otherwise(F.col("first")).alias("last"),
    )

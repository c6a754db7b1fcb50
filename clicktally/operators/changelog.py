"""Operators for reading the changelog of window counts.

A window gets a new record each time its count changes, so summing its records overcounts.
The *latest* update for a window is the one with the highest partition and offset. It does not
always have the highest count, because counts restart after a reset.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.columns import evaluate_once, coalesce_zero
from clicktally.functions.formats import (
    format_count_value,
    split_window_key,
    window_key,
)
from clicktally.operators.blocked import OFFSETS_PER_BLOCK
from clicktally.operators.decode import filter_valid
from clicktally.schemas import POSITION_SCHEMA, WINDOW_COUNT_SCHEMA

WINDOW_KEY = ["seller_id", "window_start"]


def decode_updates(records: DataFrame, *, escaped: bool = True) -> DataFrame:
    """Decode batch or streaming records, adding the window count columns and a rejection ``reason``.

    A record is a valid update if its key and value exactly match the counter's output format; all
    others are rejected as ``not_update``. Pass ``escaped=False`` for logs from legacy counters, which
    wrote unescaped seller IDs and numbers of at most 18 digits. Those values may not be valid JSON, so
    the seller is parsed from the key and the numbers from the end of the value.
    """
    value = F.col("record_value").cast("string")
    seller, start = split_window_key("record_key")
    count, end = (
        F.substring_index(F.substring_index(value, ":", -n), delim, 1)
        for n, delim in ((3, ","), (1, "}"))
    )
    numeric_fields = {"count": count, "window_start": start, "window_end": end}
    parsed = records.select(
        "*",
        evaluate_once(
            seller_id=seller,
            **{name: text.try_cast("long") for name, text in numeric_fields.items()}
        ),
    )
    max_value = 2**63 - 1 if escaped else 10**18 - 1
    checks = [
        *[F.col(name).between(0, max_value) for name in numeric_fields],
        F.col("record_key") == window_key(),
        value == format_count_value(escaped=escaped),
    ]
    return parsed.withColumn(
        "reason", F.when(reduce(and_, checks), None).otherwise("not_update")
    )


def read_updates(records: DataFrame, *, escaped: bool = True) -> DataFrame:
    """Return the valid updates in ``records`` with their partition and offset."""
    return filter_valid(decode_updates(records, escaped=escaped)).select(
        *POSITION_SCHEMA.names, *WINDOW_COUNT_SCHEMA.names
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the full latest row for each window, with the number of rows it ``superseded``.

    A row with a null log position is treated as older than any update.
    """
    value_cols = [
        name
        for name in updates.columns
        if name not in (*WINDOW_KEY, *POSITION_SCHEMA.names)
    ]
    latest = updates.groupBy(*WINDOW_KEY).agg(
        F.max(F.struct(*POSITION_SCHEMA.names, *value_cols)).alias("latest"),
        (F.count("*") - 1).alias("superseded"),
    )
    return latest.select(*WINDOW_KEY, "latest.*", "superseded").select(
        *updates.columns, "superseded"
    )


def latest_counts(updates: DataFrame) -> DataFrame:
    """Return the latest count for each window."""
    return latest_updates(
        updates.select(*POSITION_SCHEMA.names, *WINDOW_COUNT_SCHEMA.names)
    ).select(*WINDOW_COUNT_SCHEMA.names)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw value for each record key."""
    return records.groupBy("record_key").agg(
        F.max_by("record_value", F.struct(*POSITION_SCHEMA.names)).alias("record_value")
    )


def compute_deltas(
    updates: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Convert running counts to deltas that sum to each window's latest count.

    ``kind`` is ``first``, ``rise``, ``repeat`` or ``fall``. A window can have any number of updates,
    so they are compared within blocks of offsets to limit skew. Only the first update in each block
    is compared with the previous block.
    """
    block_keys = [*WINDOW_KEY, "partition_id", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("record_offset")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = updates.withColumn(
        "block",
        F.call_function("div", F.col("record_offset"), F.lit(offsets_per_block)),
    ).withColumns(
        {
            "previous": F.lag("count").over(block_window),
            "closing": F.last("count").over(full_block_window),
        }
    )
    previous = F.col("previous")
    cross_block_window = Window.partitionBy(*WINDOW_KEY).orderBy(
        "partition_id", "block"
    )
    first_in_block = lagged.filter(previous.isNull()).withColumn(
        "previous", F.lag("closing").over(cross_block_window)
    )
    delta = F.col("count") - coalesce_zero(previous)
    kind = (
        F.when(previous.isNull(), "first")
        .when(delta > 0, "rise")
        .when(delta == 0, "repeat")
        .otherwise("fall")
    )
    return first_in_block.unionByName(lagged.filter(previous.isNotNull())).select(
        *POSITION_SCHEMA.names,
        *WINDOW_KEY,
        "count",
        delta.alias("delta"),
        kind.alias("kind")
    )


def audit_repeated_updates(updates: DataFrame) -> DataFrame:
    """Return each window's latest ``count``, its number of ``updates``, and how many duplicate an earlier count."""
    per_count = updates.groupBy(*WINDOW_KEY, "count").agg(
        F.max(F.struct(*POSITION_SCHEMA.names)).alias("position"),
        F.count("*").alias("times"),
    )
    return per_count.groupBy(*WINDOW_KEY).agg(
        F.max_by("count", "position").alias("count"),
        F.sum("times").alias("updates"),
        F.sum(F.col("times") - 1).alias("repeated_updates"),
    )


def reconcile(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the windows whose stored and logged counts differ within the overlapping time range.

    The range runs from the first ``logged`` window to the last ``stored`` one. ``status`` is
    ``not_stored``, ``not_logged`` or ``different``.
    """
    overlap_start = logged.agg(F.min("window_start")).first()[0]
    overlap_end = stored.agg(F.max("window_start")).first()[0]
    in_overlap = F.col("window_start").between(F.lit(overlap_start), F.lit(overlap_end))
    stored_count = F.col("stored_count")
    log_count = F.col("log_count")
    status = (
        F.when(stored_count.isNull(), "not_stored")
        .when(log_count.isNull(), "not_logged")
        .otherwise("different")
    )
    return (
        stored.filter(in_overlap)
        .select(*WINDOW_KEY, F.col("count").alias("stored_count"))
        .join(
            logged.filter(in_overlap).select(
                *WINDOW_KEY, F.col("count").alias("log_count")
            ),
            WINDOW_KEY,
            "full",
        )
        .filter(~stored_count.eqNullSafe(log_count))
        .withColumn("status", status)
    )

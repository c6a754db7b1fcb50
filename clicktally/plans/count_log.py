"""Maintenance jobs that materialize, compact and repair a count log. The source log is never modified."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.actions import run_concurrently
from clicktally.functions.formats import format_count_value
from clicktally.operators.changelog import (
    WINDOW_KEY,
    decode_updates,
    latest_counts,
    latest_updates,
)
from clicktally.operators.decode import filter_valid, rejected
from clicktally.schemas import COUNT_RECORD_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.logs import Log
from clicktally.sources.tables import register_table, write_table


def materialize_counts(
    source: Log,
    table_name: str,
    output: str,
    quarantine: Quarantine,
    *,
    escaped: bool = True
) -> DataFrame:
    """Write each window's latest count to ``output`` and register it in the catalog as ``table_name``."""
    counts = _transform_count_log(source, latest_counts, output, quarantine, escaped)
    return register_table(source.spark, table_name, output, counts.schema)


def compact(
    source: Log, output: str, quarantine: Quarantine, *, escaped: bool = True
) -> DataFrame:
    """Write a compacted log with the latest record per window and the number of records it ``superseded``."""

    def keep_latest(updates: DataFrame) -> DataFrame:
        return latest_updates(
            updates.select(*WINDOW_KEY, *COUNT_RECORD_SCHEMA.names)
        ).drop(*WINDOW_KEY)

    return _transform_count_log(source, keep_latest, output, quarantine, escaped)


def repair(source: Log, output: str, quarantine: Quarantine) -> DataFrame:
    """Write a copy of the log with seller IDs escaped so that every value is valid JSON.

    Keys and offsets are preserved. ``status`` indicates whether a value was ``repaired`` or already ``clean``.
    """

    def escape_seller_ids(updates: DataFrame) -> DataFrame:
        status = F.when(
            format_count_value() == F.col("record_value"), "clean"
        ).otherwise("repaired")
        repaired = updates.withColumns(
            {"status": status, "record_value": format_count_value()}
        )
        return repaired.select(*COUNT_RECORD_SCHEMA.names, "status")

    return _transform_count_log(
        source, escape_seller_ids, output, quarantine, escaped=False
    )


def _transform_count_log(
    source: Log,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    quarantine: Quarantine,
    escaped: bool,
) -> DataFrame:
    """Write the transformed valid updates to ``output`` and the invalid records to ``quarantine``."""
    records = decode_updates(source.read(), escaped=escaped)
    output_df, _ = run_concurrently(
        source.spark,
        lambda: write_table(transform(filter_valid(records)), output),
        lambda: quarantine.add(rejected(records)),
    )
    return output_df

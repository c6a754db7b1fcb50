"""Hourly click counts per seller, maintained through incremental loads."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.actions import cached
from clicktally.functions.times import HOUR_MS, floor_to
from clicktally.operators.clicks import clicks_from_archive
from clicktally.schemas import LONG, STRING, build_schema
from clicktally.sources.tables import DailyTable

_SCHEMA = build_schema(
    seller_id=STRING, hour_start=LONG, count=LONG, last_arrival_ms=LONG
)


class HourlyCounts:
    """Click count and latest arrival time per seller and UTC hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, _SCHEMA, time="hour_start")

    def read(self) -> DataFrame:
        """Return the hourly counts for all loads applied so far."""
        return self._table.read().select(*_SCHEMA.names)

    def has_applied(self, load_id: str) -> bool:
        """Return whether ``load_id`` has already been committed."""
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits and _ . -, not {load_id!r}"
            )
        return self._table.last_label(load_id) is not None

    def apply(self, records: DataFrame, load_id: str) -> None:
        """Merge a load of archive records into the hourly counts, unless ``load_id`` was already applied.

        The load ID and the counts are committed atomically, so a crash cannot leave them inconsistent.
        """
        if self.has_applied(load_id):
            return
        clicks = clicks_from_archive(records).select(
            "seller_id", floor_to("event_ms", HOUR_MS), "copies", "arrival_ms"
        )
        with cached(
            _aggregate_hourly_counts(clicks.toDF(*_SCHEMA.names))
        ) as new_counts:
            stored_counts = self._table.read(self._table.days_of(new_counts)).select(
                *_SCHEMA.names
            )
            self._table.replace_days(
                _aggregate_hourly_counts(stored_counts.unionByName(new_counts)),
                label=load_id,
            )


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("seller_id", "hour_start").agg(
        F.sum("count").alias("count"), F.max("last_arrival_ms").alias("last_arrival_ms")
    )

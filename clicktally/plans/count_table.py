"""The persisted window count table and its load, upsert, correction and retention jobs."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import DAY_MS, HOUR_MS, floor_to, midnight_ms
from clicktally.operators.changelog import WINDOW_KEY, latest_updates
from clicktally.operators.clicks import clicks_from_archive
from clicktally.operators.windows import (
    FIVE_SECOND_WINDOWS,
    WindowConfig,
    count_by_window,
)
from clicktally.schemas import (
    BOOLEAN,
    LONG,
    POSITION_SCHEMA,
    STRING,
    WINDOW_COUNT_SCHEMA,
    build_schema,
)
from clicktally.sources.batches import BatchTable
from clicktally.sources.tables import RETENTION_S, DailyTable

_SCHEMA = build_schema(
    WINDOW_COUNT_SCHEMA,
    POSITION_SCHEMA,
    grain=STRING,
    late_count=LONG,
    backfilled=BOOLEAN,
)
_REJECTED_COUNT_SCHEMA = build_schema(
    WINDOW_COUNT_SCHEMA, POSITION_SCHEMA, kind=STRING, reason=STRING
)
_RETENTION_LABEL_PREFIX = "aged_before_"


class CountTable:
    """Window counts partitioned by ``window_date``.

    Each row stores its count, its ``grain`` (``window``, or ``hour`` after rollup), the ``late_count`` added by
    corrections, a ``backfilled`` flag, and the partition and offset of its source log update, if any.
    All jobs are idempotent.

    Updates are appended and compacted into their date partitions every ``compact_every`` writes. Other jobs
    overwrite the affected partitions. Readers have ``retain_s`` seconds to finish before this run deletes the
    files it replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        compact_every: int = 300,
        retain_s: float = RETENTION_S,
    ):
        self._table = DailyTable(
            spark, path, _SCHEMA, "window_start", latest_updates, retain_s
        )
        self._set_aside = BatchTable(spark, f"{path}/set_aside", _REJECTED_COUNT_SCHEMA)
        self._compact_every = compact_every

    def read(self, days: list[date] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the date partitions in ``days``."""
        return self._table.read(days)

    def read_windows_of(self, counts: DataFrame) -> DataFrame:
        """Return the current rows for the windows in ``counts``, scanning only the files in their time range."""
        first, last = counts.agg(F.min("window_start"), F.max("window_start")).first()
        candidates = self.read(self._table.days_of(counts)).filter(
            F.col("window_start").between(F.lit(first), F.lit(last))
        )
        return candidates.join(
            counts.select(*WINDOW_KEY).distinct(), WINDOW_KEY, "left_semi"
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected changes with their ``kind`` (``update`` or ``correction``) and ``reason``.

        ``aged_out`` means the window was rolled up into an hour; ``backfilled`` means its clicks are already counted.
        """
        return self._set_aside.read().distinct()

    def superseded(self) -> list[str]:
        """List directories containing only superseded rows. They can be deleted once existing readers finish."""
        return [folder.path for folder in self._table.superseded()]

    def load(self, counts: DataFrame) -> None:
        """Write ``counts``, overwriting the date partitions they belong to."""
        self._table.replace_days(_with_default_columns(counts))

    def backfill(
        self,
        history: DataFrame,
        first: date | None = None,
        last: date | None = None,
        windows: WindowConfig = FIVE_SECOND_WINDOWS,
    ) -> None:
        """Recompute counts for the dates ``first`` through ``last`` from the archive, including late clicks.

        Omit a bound for an open-ended range. Other partitions are left unchanged, and their clicks are not read.
        """
        window_start = F.col("window_start")
        record_ts = F.col("record_ts")
        in_range = F.lit(True)
        if first is not None:
            history = history.filter(
                record_ts >= F.timestamp_millis(F.lit(midnight_ms(first)))
            )
            in_range &= window_start >= midnight_ms(first)
        if last is not None:
            end_ms = midnight_ms(last + timedelta(days=1))
            history = history.filter(
                record_ts < F.timestamp_millis(F.lit(end_ms + windows.size_ms))
            )
            in_range &= window_start < end_ms
        counts = count_by_window(clicks_from_archive(history), windows).filter(in_range)
        days_in_range = [
            day
            for day in self._table.days()
            if (first or date.min) <= day <= (last or date.max)
        ]
        self._table.replace_days(
            _with_default_columns(counts.withColumn("backfilled", F.lit(True))),
            also=days_in_range,
        )

    def merge_updates(self, updates: DataFrame) -> None:
        """Upsert the latest update for each window, regardless of arrival order."""
        latest = latest_updates(_with_default_columns(updates))
        self._table.patch_days(
            self._not_aged_out(latest, "update"), self._compact_every
        )

    def correct(self, late_counts: DataFrame) -> None:
        """Add clicks that were dropped as late to the stored counts, inserting any missing windows.

        ``late_counts`` must include all late clicks for its windows because it replaces earlier corrections.
        Backfilled windows already include their late clicks, so corrections to them are rejected.
        """
        late_counts = self._not_aged_out(
            _with_default_columns(late_counts), "correction"
        )
        days = self._table.days_of(late_counts)
        if not days:
            return
        backfilled_keys = self.read(days).filter("backfilled").select(*WINDOW_KEY)
        late_counts = self._except(
            late_counts, backfilled_keys, "correction", "backfilled"
        )
        corrections = late_counts.select(
            *WINDOW_KEY, "window_end", F.col("count").alias("now_late")
        )
        late_count = F.coalesce("now_late", "late_count")
        corrected_columns = {
            "count": coalesce_zero(F.col("count") - F.col("late_count")) + late_count,
            "late_count": late_count,
        }
        join_keys = [*WINDOW_KEY, "window_end", "grain"]
        merged = self.read(days).join(
            corrections.withColumn("grain", F.lit("window")), join_keys, "full"
        )
        self._table.replace_days(merged.withColumns(corrected_columns))

    def age_out(self, retention_ms: int = DAY_MS) -> None:
        """Roll windows up to hourly rows for all complete hours more than ``retention_ms`` before the latest window.

        Rolling up a seller's hour removes its windows, so later updates and corrections to them are rejected.
        Changes for any other seller or hour are still applied, then rolled up by the next run.
        """
        window_start = F.col("window_start")
        is_window = F.col("grain") == "window"
        max_window_start = self.read().agg(F.max(window_start)).first()[0]
        if max_window_start is None:
            return
        cutoff = (max_window_start - retention_ms) // HOUR_MS * HOUR_MS
        days = self._table.days_of(
            self.read().filter(is_window & (window_start < cutoff))
        )
        if not days:
            return
        counts = self.read(days)
        hourly_counts = (
            counts.filter(window_start < cutoff)
            .groupBy("seller_id", floor_to(window_start, HOUR_MS).alias("window_start"))
            .agg(F.sum("count").alias("count"), F.sum("late_count").alias("late_count"))
            .withColumns({"window_end": window_start + HOUR_MS, "grain": F.lit("hour")})
        )
        retained_counts = counts.filter(window_start >= cutoff).unionByName(
            hourly_counts, allowMissingColumns=True
        )
        previous_cutoff = self._aged_before()
        self._table.replace_days(
            retained_counts,
            label=f"{_RETENTION_LABEL_PREFIX}{cutoff if previous_cutoff is None else max(cutoff, previous_cutoff)}",
        )

    def _aged_before(self) -> int | None:
        """Return the exclusive upper time bound of the rolled-up windows, or None if there has been no rollup."""
        label = self._table.last_label(f"{_RETENTION_LABEL_PREFIX}*")
        return int(label.removeprefix(_RETENTION_LABEL_PREFIX)) if label else None

    def _not_aged_out(self, counts: DataFrame, kind: str) -> DataFrame:
        cutoff = self._aged_before()
        days = (
            []
            if cutoff is None
            else self._table.days_of(counts.filter(F.col("window_start") < cutoff))
        )
        if not days:
            return counts
        rolled_up_hours = (
            self.read(days)
            .filter(F.col("grain") == "hour")
            .select("seller_id", F.col("window_start").alias("hour"))
        )
        return self._except(
            counts.withColumn("hour", floor_to("window_start", HOUR_MS)),
            rolled_up_hours,
            kind,
            "aged_out",
        )

    def _except(
        self, counts: DataFrame, excluded_keys: DataFrame, kind: str, reason: str
    ) -> DataFrame:
        """Record the counts matching ``excluded_keys`` as rejected and return the remaining rows."""
        rejected_counts = counts.join(excluded_keys, excluded_keys.columns, "left_semi")
        if rejected_counts.isEmpty():
            return counts
        self._set_aside.append(
            rejected_counts.withColumns({"kind": F.lit(kind), "reason": F.lit(reason)}),
            uuid4().hex,
        )
        return counts.join(excluded_keys, excluded_keys.columns, "left_anti")


def _with_default_columns(counts: DataFrame) -> DataFrame:
    """Select the table's columns from ``counts``, filling missing columns with their defaults."""
    defaults = {"grain": "window", "late_count": 0, "backfilled": False}
    missing_columns = {
        field.name: F.lit(defaults.get(field.name)).cast(field.dataType)
        for field in _SCHEMA
        if field.name not in counts.columns
    }
    return counts.withColumns(missing_columns).select(*_SCHEMA.names)

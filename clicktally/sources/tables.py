"""Parquet tables: write-once tables, versioned daily partitions, and micro-batch snapshots and changelogs."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from clicktally.functions.times import MINUTE_MS, floor_to, midnight_ms, utc_date
from clicktally.schemas import build_schema
from clicktally.sources.folders import Folder, ManagedFolder, create_empty_df

# Retain superseded data this long so that in-flight readers can finish.
RETENTION_S = 3_600
# Rebalance by time buckets of this size, so a day is written in parallel without every task adding a file to it.
_FILE_SPAN_MS = 15 * MINUTE_MS
_METRICS_TIMEOUT_S = 10

MergeFn = Callable[[DataFrame], DataFrame]
"""Merges a table's base rows and change records, in any order, into its current rows."""


def write_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back. Fails if the directory already exists."""
    df.write.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_with_metrics(
    df: DataFrame, path: str, split_by: str | None = None, **metrics: Column
) -> dict:
    """Write ``df`` to the new directory ``path`` and return the aggregate metrics observed during the write."""
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    df.observe(observation, *metric_exprs).write.parquet(path, partitionBy=split_by)
    # Metrics arrive via a listener event that Spark may drop under load, and a plan known to be empty reports none.
    future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_TIMEOUT_S
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    if future.isCompleted() and observation._jo.getRow().length():
        return observation.get
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .agg(*metric_exprs)
        .first()
        .asDict()
    )


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Point the catalog table ``name`` at the Parquet directory ``path``, leaving any previous files in place."""
    path = Folder(spark, path).absolute()
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
        return spark.table(name)
    return spark.catalog.createTable(name, path, source="parquet", schema=schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on the files Spark has already listed."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class _DeferredCleanup:
    """Tracks this run's superseded directories and deletes each on the first sweep after ``retain_s`` seconds."""

    def __init__(self, retain_s: float):
        self._retain_s = retain_s
        self._waiting: dict[str, tuple[float, ManagedFolder]] = {}

    def sweep(self, *superseded_dirs: ManagedFolder) -> None:
        now = time.monotonic()
        for managed_dir in superseded_dirs:
            self._waiting.setdefault(
                managed_dir.folder.path, (now + self._retain_s, managed_dir)
            )
        for path in [
            path for path, (expires_at, _) in self._waiting.items() if expires_at <= now
        ]:
            self._waiting.pop(path)[1].remove()


class DailyTable:
    """A table partitioned by the UTC date of a time column, with atomic updates to any set of partitions.

    Overwriting Parquet partitions in place is not atomic and cannot empty a partition. Instead, each write
    creates a ``version=<number>-<label>`` directory with a ``window_date=<day>`` partition per day it covers.
    A partition is read from the latest version that replaced it, and ``merge`` applies any later
    patches. Labels record which writes have been applied.
    """

    DAY = "window_date"
    _PATCH = "~patch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        merge_fn: MergeFn = lambda df: df,
        retain_s: float = RETENTION_S,
    ):
        self._folder = Folder(spark, path)
        self.schema = schema
        self._time = time
        self._merge = merge_fn
        self._own: dict[str, ManagedFolder] = {}
        self._retirement = _DeferredCleanup(retain_s)

    def _day(self) -> Column:
        """Return the partition date column, clamping timestamps to the supported date range."""
        min_ms = F.lit(midnight_ms(date.min))
        max_ms = F.lit(midnight_ms(date.max))
        return utc_date(F.greatest(min_ms, F.least(self._time, max_ms))).alias(self.DAY)

    def _is_patch(self, day_dir: Folder) -> bool:
        return day_dir.parent.name.endswith(self._PATCH)

    def _layers(self) -> dict[date, list[Folder]]:
        """Map each date to its current base and patch directories, oldest first."""
        dirs_by_day = defaultdict(list)
        for day_dir in self._folder.children(f"version=*/{self.DAY}=*"):
            day_dirs = dirs_by_day[date.fromisoformat(day_dir.value)]
            if not self._is_patch(day_dir):
                day_dirs.clear()
            day_dirs.append(day_dir)
        return dict(dirs_by_day)

    def days(self) -> list[date]:
        """Return all partition dates ever written, in ascending order."""
        return sorted(self._layers())

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        return [row[0] for row in df.select(self._day()).distinct().collect()]

    def last_label(self, pattern: str) -> str | None:
        """Return the latest version label matching the glob ``pattern``, or None if there is no match."""
        version_dir = self._folder.last_child(f"version={'?' * 10}-{pattern}")
        return version_dir.value.partition("-")[2] if version_dir else None

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows with their ``window_date``, optionally restricted to ``days``."""
        dirs_by_day = self._layers()
        unpatched_dirs = []
        patched_dirs = []
        for day in sorted(
            dirs_by_day.keys() if days is None else dirs_by_day.keys() & days
        ):
            (
                patched_dirs if self._is_patch(dirs_by_day[day][-1]) else unpatched_dirs
            ).extend(dirs_by_day[day])
        df = self._scan(unpatched_dirs)
        return (
            df.union(self._merge(self._scan(patched_dirs)).select(*df.columns))
            if patched_dirs
            else df
        )

    def _scan(self, day_dirs: list[Folder]) -> DataFrame:
        spark = self._folder.spark
        schema = build_schema(self.schema, **{self.DAY: DateType()})
        if not day_dirs:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*[day_dir.path for day_dir in day_dirs]).select(
            *schema.names
        )

    def replace_days(
        self, df: DataFrame, *, also: Iterable[date] = (), label: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``. Dates in ``also`` are emptied if ``df`` has no rows for them."""
        self._write(df, label or "", also)
        superseded = self.superseded()
        day_dirs = [
            self._own[folder.parent.name] / folder.name
            for folder in superseded
            if folder.parent.name in self._own
        ]
        self._retirement.sweep(
            *day_dirs,
            *[
                self._own.pop(folder.name)
                for folder in superseded
                if folder.name in self._own
            ],
        )

    def patch_days(self, changes_df: DataFrame, compact_every: int) -> None:
        """Write ``changes_df`` as a patch, compacting all patches every ``compact_every`` writes."""
        if (self._write(changes_df, self._PATCH) + 1) % compact_every == 0:
            self.compact()
        self._retirement.sweep()

    def compact(self) -> None:
        """Rewrite patched partitions so that they no longer need a merge on read."""
        if patched_days := [
            day
            for day, day_dirs in self._layers().items()
            if self._is_patch(day_dirs[-1])
        ]:
            self.replace_days(self.read(patched_days))

    def superseded(self) -> list[Folder]:
        """Return directories that new readers do not need: whole versions, and replaced partitions of retained ones."""
        active_paths = {
            day_dir.path for day_dirs in self._layers().values() for day_dir in day_dirs
        }
        superseded_dirs = []
        for version_dir in self._folder.children("version=*")[:-1]:
            day_dirs = version_dir.children(f"{self.DAY}=*")
            replaced_dirs = [
                day_dir for day_dir in day_dirs if day_dir.path not in active_paths
            ]
            is_unlabelled = version_dir.value.partition("-")[2] in ("", self._PATCH)
            superseded_dirs += (
                [version_dir]
                if is_unlabelled and len(replaced_dirs) == len(day_dirs)
                else replaced_dirs
            )
        return superseded_dirs

    def _write(self, df: DataFrame, label: str, also: Iterable[date] = ()) -> int:
        """Commit a new version and return its number."""
        latest_dir = self._folder.last_child("version=*")
        version = int(latest_dir.value.partition("-")[0]) + 1 if latest_dir else 0
        version_dir = self._folder / f"version={version:010d}-{label}"

        def write_partitions(path: str) -> None:
            dated_df = df.select(
                *self.schema.names,
                self._day(),
                floor_to(self._time, _FILE_SPAN_MS).alias("_span"),
            )
            dated_df.hint("rebalance", "_span").drop("_span").write.partitionBy(
                self.DAY
            ).parquet(path)
            for day in also:
                Folder(df.sparkSession, f"{path}/{self.DAY}={day}").create()

        published_dir = version_dir.publish(write_partitions)
        if published_dir is None:
            raise FileExistsError(
                f"another job wrote {version_dir.path} at the same time"
            )
        self._own[version_dir.name] = published_dir
        return version


class SnapshotTable:
    """A table written as a full snapshot in each micro-batch, under ``batch=<number>``.

    Each batch reads only the previous batch's snapshot, so a retry starts from the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        retain_s: float = RETENTION_S,
    ):
        self._folder = Folder(spark, path)
        self.schema = schema
        self._own: dict[int, ManagedFolder] = {}
        self._retirement = _DeferredCleanup(retain_s)

    def _snapshot(self, batch_id: int) -> Folder:
        return self._folder / f"batch={batch_id:010d}"

    def _parts_of(self, batch_id: int) -> range:
        """Return the IDs of the batches needed to read the table as of ``batch_id``."""
        return range(batch_id, batch_id + 1)

    def last_batch(self) -> int:
        """Return the batch ID of the latest snapshot, or -1 if there is none."""
        latest_dir = self._folder.last_child("batch=*")
        return int(latest_dir.value) if latest_dir else -1

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of ``batch_id`` (the latest by default). The table is empty before the first batch."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return create_empty_df(self._folder.spark, self.schema)
        paths = [self._snapshot(part_id).path for part_id in self._parts_of(batch_id)]
        return self._folder.spark.read.schema(self.schema).parquet(*paths)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's snapshot, unless an earlier attempt already did."""
        self._keep(
            batch_id,
            self._snapshot(batch_id).publish(
                df.select(*self.schema.names).write.parquet
            ),
        )

    def _keep(self, batch_id: int, snapshot_dir: ManagedFolder | None) -> None:
        """Track a snapshot written by this run and schedule cleanup of those not needed even to retry its batch."""
        if snapshot_dir is not None:
            self._own[batch_id] = snapshot_dir
        obsolete_ids = [
            owned_id
            for owned_id in self._own
            if owned_id < self._parts_of(batch_id - 1).start
        ]
        self._retirement.sweep(*map(self._own.pop, obsolete_ids))


class ChangelogTable(SnapshotTable):
    """A table that stores each micro-batch's changes, with a full snapshot every 32 batches."""

    _WHOLE_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: MergeFn,
        retain_s: float = RETENTION_S,
    ):
        super().__init__(spark, path, schema, retain_s)
        self._merge = merge_fn

    def _parts_of(self, batch_id: int) -> range:
        return range(batch_id - batch_id % self._WHOLE_EVERY, batch_id + 1)

    def read(self, batch_id: int | None = None) -> DataFrame:
        return self._merge(super().read(batch_id))

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows, unless an earlier attempt already did."""
        if batch_id % self._WHOLE_EVERY == 0:
            df = self._merge(
                super().read(batch_id - 1).union(df.select(*self.schema.names))
            )
        super().save(df, batch_id)

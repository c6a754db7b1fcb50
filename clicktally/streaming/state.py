"""State persisted between micro-batches by jobs that track per-partition stream time.

Spark's built-in streaming state closes windows using a single global watermark, and a keyed stateful function
would route each partition's clicks through a single task. These jobs therefore store their stream times and
open windows in Parquet tables and update them with regular joins and aggregations.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.functions.columns import sum_where
from clicktally.schemas import LONG, NEXT_OFFSET_SCHEMA, build_schema
from clicktally.sources.folders import Folder, create_empty_df
from clicktally.sources.logs import Offsets, fetch_offsets
from clicktally.sources.tables import RETENTION_S, SnapshotTable, write_with_metrics

STREAM_TIME_SCHEMA = build_schema(
    NEXT_OFFSET_SCHEMA, stream_time_ms=LONG, quiet_batches=LONG
)

_DAWN_OF_TIME, _END_OF_TIME = -(2**63), 2**63 - 1


class StateFolder:
    """A job's persisted state: its checkpoint, per-partition stream times and state tables.

    These are stored in the latest ``generation=<number>`` directory. A reset starts a new generation, so the
    old state is never reused but can still be recovered after an accidental reset.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def __str__(self) -> str:
        return self._root.path

    def _current(self) -> Folder:
        return self._root.last_child("generation=*") or self._generation(0)

    def _generation(self, generation: int) -> Folder:
        return self._root / f"generation={generation:06d}"

    def path_of(self, name: str) -> str:
        """Return the path of a table or checkpoint in the current generation."""
        return (self._current() / name).path

    def clocks(self, retain_s: float = RETENTION_S) -> SnapshotTable:
        """Return the table of each partition's next offset, stream time and micro-batch count since its last click."""
        return SnapshotTable(
            self._root.spark, self.path_of("clocks"), STREAM_TIME_SCHEMA, retain_s
        )

    def reset(self, start_offsets: DataFrame | None = None) -> None:
        """Reset all offsets, stream times and counts. The job must not be running.

        The next run reads each partition from its ``next_offset`` in ``start_offsets``, falling back to
        its earliest record.
        """

        def write_generation(path: str) -> None:
            Folder(self._root.spark, path).create()
            if start_offsets is not None:
                start_offsets.select(*NEXT_OFFSET_SCHEMA.names).write.parquet(
                    f"{path}/start_offsets"
                )

        self._generation(int(self._current().value) + 1).publish(write_generation)

    def start_offsets(self) -> Offsets:
        """Return the starting offsets set by the last reset."""
        offsets_dir = self._current() / "start_offsets"
        return (
            fetch_offsets(offsets_dir.read(NEXT_OFFSET_SCHEMA))
            if offsets_dir.exists()
            else {}
        )

    def claim(self, settings: str) -> None:
        """Record ``settings`` on first use and validate them on resume, to avoid mixing incompatible windows."""
        saved_settings = self._current().last_child("settings=*")
        if saved_settings is None:
            (self._current() / f"settings={settings}").create()
        elif saved_settings.value != settings:
            raise ValueError(
                f"{self._root.path} was written with {saved_settings.value}; reset it to run with {settings}"
            )


class WindowTable(SnapshotTable):
    """State table for all of a job's windows or sessions. Only open rows carry over to the next micro-batch.

    Closed rows stay in the ``status=closed`` directory of the batch that closed them. The job rereads them only
    when a new or previously idle partition lags behind the others and may still update them. They then return to
    the active state, and ``status=reopened`` rows retract the closed versions. Each batch records its watermark,
    so only the batches that may contain such rows are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        closes_at: Column,
        retain_s: float = RETENTION_S,
    ):
        super().__init__(spark, path, schema, retain_s)
        self._closes_at = closes_at

    def carried_into(self, batch_id: int, reopen_after_ms: int | None) -> DataFrame:
        """Return the rows a batch may update: open rows, and closed rows whose close time exceeds ``reopen_after_ms``."""
        open_df = self._part(batch_id - 1, "open")
        if self._reopens(batch_id, reopen_after_ms):
            return open_df.union(self._reopened(batch_id, reopen_after_ms))
        return open_df

    def advance(
        self,
        batch_id: int,
        df: DataFrame,
        watermark_ms: int | None,
        reopen_after_ms: int | None,
        sums: Sequence[str] = (),
    ) -> dict[str, int]:
        """Save a micro-batch's updated state, closing rows whose close time is at or before ``watermark_ms``.

        Returns the total of each column in ``sums``, even if an earlier attempt already saved the batch.
        """
        status = F.when(self._closes_at <= F.lit(watermark_ms), "closed").otherwise(
            "open"
        )
        df = df.select(*self.schema.names, status.alias("status"))
        if self._reopens(batch_id, reopen_after_ms):
            df = df.union(
                self._reopened(batch_id, reopen_after_ms).withColumn(
                    "status", F.lit("reopened")
                )
            )
        totals = {}

        def build_metrics(condition: Column) -> dict[str, Column]:
            return {name: sum_where(condition, name).alias(name) for name in sums}

        def write_snapshot(path: str) -> None:
            if sums:
                totals.update(
                    write_with_metrics(
                        df,
                        path,
                        "status",
                        **build_metrics(F.col("status") != "reopened"),
                    )
                )
            else:
                df.write.parquet(path, partitionBy="status")
            prev_watermark_ms = self._closing_reached(batch_id - 1)
            Folder(df.sparkSession, path).note(
                closed=(
                    prev_watermark_ms
                    if watermark_ms is None
                    else max(prev_watermark_ms, watermark_ms)
                )
            )

        snapshot = self._snapshot(batch_id).publish(write_snapshot)
        self._keep(batch_id, snapshot and snapshot / "status=open")
        if snapshot is None and sums:
            return (
                self.handled_in(batch_id)
                .agg(*build_metrics(F.lit(True)).values())
                .first()
                .asDict()
            )
        return totals

    def handled_in(self, batch_id: int) -> DataFrame:
        """Return the rows that the given micro-batch either left open or closed."""
        return self._part(batch_id, "open", "closed")

    def read(self, batch_id: int | None = None, closed_after: int = -1) -> DataFrame:
        """Read the rows as of ``batch_id`` (default: latest), except those closed in or before batch ``closed_after``."""
        as_of_batch = self.last_batch() if batch_id is None else batch_id
        return self._part(as_of_batch, "open").union(
            self._closed(range(closed_after + 1, as_of_batch + 1), F.lit(True))
        )

    def _closing_reached(self, batch_id: int) -> int:
        """Return the watermark: an upper bound on the close time of rows closed by this or an earlier batch."""
        return (
            _DAWN_OF_TIME
            if batch_id < 0
            else int(self._snapshot(batch_id).noted("closed") or _END_OF_TIME)
        )

    def _reopens(self, batch_id: int, reopen_after_ms: int | None) -> bool:
        return reopen_after_ms is not None and reopen_after_ms < self._closing_reached(
            batch_id - 1
        )

    def _reopened(self, batch_id: int, reopen_after_ms: int) -> DataFrame:
        first_batch_id = bisect_right(
            range(batch_id), reopen_after_ms, key=self._closing_reached
        )
        return self._closed(
            range(first_batch_id, batch_id), self._closes_at > reopen_after_ms
        )

    def _part(self, batch_id: int, *statuses: str) -> DataFrame:
        snapshot = self._snapshot(batch_id)
        if batch_id >= 0 and not snapshot.exists():
            raise FileNotFoundError(f"the saved state {snapshot.path} is missing")
        return self._scan(self._paths([batch_id], *statuses))

    def _closed(self, batch_ids: range, condition: Column) -> DataFrame:
        closed_df = self._scan(self._paths(batch_ids, "closed")).filter(condition)
        reopened_paths = self._paths(batch_ids, "reopened")
        return (
            closed_df.exceptAll(self._scan(reopened_paths).filter(condition))
            if reopened_paths
            else closed_df
        )

    def _paths(self, batch_ids: Sequence[int], *statuses: str) -> list[str]:
        folders = (
            self._snapshot(batch_id) / f"status={status}"
            for batch_id in batch_ids
            for status in statuses
        )
        return [folder.path for folder in folders if folder.exists()]

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self._folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

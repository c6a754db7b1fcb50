"""Replay an archived table as an ordered stream.

Archive files are unordered, whereas a live log delivers records in sequence. A replay writes the
archive once, partitioned into consecutive slices, then moves the slices one at a time into a streaming
source directory. Each slice can contain as many files as the cluster needs to write it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicktally.functions.times import floor_div
from clicktally.sources.folders import Folder
from clicktally.sources.logs import FolderLog, Log, Offsets, is_at_or_after_offsets
from clicktally.sources.workspace import materialize, create_workspace

_ROWS_PER_SLICE = 500_000_000
# Each task writes one file per slice it has rows for. Above this many slices, rebalance first to limit the file count.
_FILES_PER_TASK = 8


class Replay:
    """Stages slices of a table and publishes them to ``log`` in order."""

    def __init__(
        self, df: DataFrame, schema: StructType, slice_id: Column, slices: int
    ):
        spark = df.sparkSession
        workspace = Folder(spark, create_workspace(spark))
        staging_dir = workspace / "waiting"
        sliced_df = df.select(*schema.names, slice_id.alias("slice"))
        if slices > _FILES_PER_TASK:
            sliced_df = sliced_df.hint("rebalance", "slice")
        sliced_df.write.partitionBy("slice").parquet(staging_dir.path)
        self._waiting = sorted(
            staging_dir.children("slice=*"), key=lambda slice_dir: int(slice_dir.value)
        )
        self._live = workspace / "live"
        self.log = FolderLog(spark, self._live.path, schema).create()

    @classmethod
    def by_offset(
        cls,
        archive: Log,
        min_slices: int = 2,
        rows_per_slice: int = _ROWS_PER_SLICE,
        start: Offsets | None = None,
    ) -> Replay:
        """Split each partition's offset range into equal slices, beginning at ``start``."""
        is_unread = is_at_or_after_offsets(start or {})
        offset = F.col("record_offset").cast("double")
        agg_exprs = [
            F.min(offset).alias("low"),
            F.max(offset).alias("high"),
            F.count("*").alias("rows"),
        ]
        bounds_df = materialize(
            archive.read().filter(is_unread).groupBy("partition_id").agg(*agg_exprs)
        )
        slices = max(
            min_slices,
            ceil((bounds_df.agg(F.sum("rows")).first()[0] or 0) / rows_per_slice),
        )
        offset_fraction = (offset - F.col("low")) / (F.col("high") - F.col("low") + 1)
        records_df = (
            archive.read_for_decoding()
            .filter(is_unread)
            .join(F.broadcast(bounds_df), "partition_id", "left")
        )
        return cls(
            records_df, archive.schema, F.floor(offset_fraction * slices), slices
        )

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        time_ms: Column,
        min_slices: int = 2,
        rows_per_slice: int = _ROWS_PER_SLICE,
    ) -> Replay:
        """Split ``df`` at quantiles of ``time_ms``, for jobs whose result is independent of slice boundaries.

        Rows with equal timestamps share a slice; null timestamps come first.
        """
        slices = max(min_slices, ceil(df.count() / rows_per_slice))
        probabilities = [(index + 1) / slices for index in range(slices)]
        quantiles = df.agg(
            F.percentile_approx(time_ms, probabilities, 20 * slices)
        ).first()[0] or [0]
        return cls(
            df,
            df.schema,
            F.size(F.filter(F.lit(quantiles), lambda quantile: time_ms > quantile)),
            slices,
        )

    @classmethod
    def by_span(cls, df: DataFrame, time_ms: Column, span_ms: int) -> Replay:
        """Split ``df`` at multiples of ``span_ms``, regardless of row count. ``time_ms`` must not be null."""
        slice_id = floor_div(time_ms, span_ms)
        return cls(df, df.schema, slice_id, df.select(slice_id).distinct().count())

    def feed(self, query: StreamingQuery, slices: int | None = None) -> None:
        """Publish the next ``slices`` (all by default), waiting for ``query`` to process each one."""
        for slice_dir in self._waiting[:slices]:
            slice_dir.move_to(self._live / slice_dir.name)
            self._waiting.remove(slice_dir)
            query.processAllAvailable()

    def play(self, query: StreamingQuery, slices: int | None = None) -> None:
        """Wait for ``query`` to catch up, feed it the next ``slices``, then stop it."""
        try:
            query.processAllAvailable()
            self.feed(query, slices)
        finally:
            query.stop()

"""Streaming consumers of a count log. Pass ``escaped=False`` for logs written by a legacy counter."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.actions import cached, run_concurrently
from clicktally.operators.changelog import decode_updates, latest_counts, read_updates
from clicktally.operators.decode import filter_valid
from clicktally.plans.count_table import CountTable
from clicktally.schemas import INT, LONG, STRING, build_schema
from clicktally.sources.batches import BatchTable
from clicktally.sources.logs import Log
from clicktally.sources.tables import ChangelogTable, SnapshotTable
from clicktally.streaming.running import (
    EVERY_SECOND,
    MicroBatch,
    Trigger,
    start_foreach_batch,
)
from clicktally.streaming.sinks import create_report_sink


def start_upserts(
    source: Log,
    table: CountTable,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    *,
    escaped: bool = True,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of count updates into ``table``."""
    updates = read_updates(source.read_stream(), escaped=escaped)
    return start_foreach_batch(
        updates, checkpoint, lambda batch: table.merge_updates(batch.rows), trigger
    )


class CountMonitor:
    """Forwards a count log unchanged, writing a report line per update and metrics per micro-batch."""

    _METRICS = build_schema(
        batch_number=LONG,
        partition_id=LONG,
        forwarded=LONG,
        reported=LONG,
        max_count=LONG,
        newest_window_start=LONG,
    )

    def __init__(self, spark: SparkSession, state: str):
        self._checkpoint = f"{state}/checkpoint"
        self._metrics = BatchTable(spark, f"{state}/metrics", self._METRICS)

    def metrics(self) -> DataFrame:
        """Return one row of metrics per micro-batch and partition."""
        return self._metrics.read()

    def totals(self) -> DataFrame:
        """Return per-partition metrics aggregated over all micro-batches."""
        return self._add_up(self.metrics())

    def start(
        self,
        source: Log,
        target: Log,
        report: str,
        trigger: Trigger = EVERY_SECOND,
        *,
        escaped: bool = True,
    ) -> StreamingQuery:
        """Read ``source`` once and write to ``target``, the ``report`` directory and the metrics table."""
        is_update = F.col("reason").isNull()
        metric_columns = {
            "forwarded": F.lit(1),
            "reported": is_update.cast("long"),
            "max_count": F.when(is_update, F.col("count")),
            "newest_window_start": F.when(is_update, F.col("window_start")),
        }

        def process_batch(batch: MicroBatch) -> None:
            metrics = self._add_up(batch.rows.withColumns(metric_columns))
            batch_id = F.lit(batch.number).cast("long")
            run_concurrently(
                batch.rows.sparkSession,
                lambda: target.forward(batch.rows, batch.label),
                lambda: create_report_sink(report)(
                    filter_valid(batch.rows), batch.label
                ),
                lambda: self._metrics.append(
                    metrics.withColumn("batch_number", batch_id), batch.label
                ),
            )

        return start_foreach_batch(
            decode_updates(source.read_stream(), escaped=escaped),
            self._checkpoint,
            process_batch,
            trigger,
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("partition_id").agg(
            *[F.sum(name).alias(name) for name in ("forwarded", "reported")],
            *[F.max(name).alias(name) for name in ("max_count", "newest_window_start")],
        )


class Leaderboard:
    """Ranks the top sellers by total clicks, using the latest count for each window.

    Any past window may be updated again, so the latest count of every window is retained. Each micro-batch looks up
    the affected windows and writes only the deltas to their sellers' totals. The ranking is computed from the totals.
    """

    _TOTALS = build_schema(seller_id=STRING, total=LONG, windows=LONG)
    _BOARD = build_schema(build_schema(rank=INT), _TOTALS)

    def __init__(self, spark: SparkSession, state: str, size: int = 20):
        self._checkpoint = f"{state}/checkpoint"
        self._counts = CountTable(spark, f"{state}/counts")
        self._totals = ChangelogTable(
            spark, f"{state}/totals", self._TOTALS, self._add_up
        )
        self._board = SnapshotTable(spark, f"{state}/board", self._BOARD)
        self._size = size

    def read(self) -> DataFrame:
        """Return the ranking as of the latest micro-batch. Ties are broken by seller ID in code point order."""
        return self._board.read()

    def start(
        self, source: Log, trigger: Trigger = EVERY_SECOND, *, escaped: bool = True
    ) -> StreamingQuery:
        """Start consuming a count log, resuming from the checkpoint."""
        updates = read_updates(source.read_stream(), escaped=escaped)
        return start_foreach_batch(updates, self._checkpoint, self._refresh, trigger)

    @staticmethod
    def _add_up(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("seller_id").agg(
            F.sum("total").alias("total"), F.sum("windows").alias("windows")
        )

    def _refresh(self, batch: MicroBatch) -> None:
        def to_deltas(counts: DataFrame, sign: int) -> DataFrame:
            return counts.select(
                "seller_id",
                (sign * F.col("count")).alias("total"),
                F.lit(sign).alias("windows"),
            )

        # Save the deltas before merging. Otherwise a retry could find the batch already merged and compute none.
        with cached(
            self._counts.read_windows_of(batch.rows).select(*batch.rows.columns)
        ) as old_df:
            new_df = latest_counts(old_df.union(batch.rows))
            self._totals.save(
                self._add_up(to_deltas(new_df, 1).union(to_deltas(old_df, -1))),
                batch.number,
            )
        self._counts.merge_updates(batch.rows)
        order = [F.desc("total"), F.asc("seller_id")]
        top_sellers = self._totals.read(batch.number).orderBy(*order).limit(self._size)
        self._board.save(
            top_sellers.withColumn("rank", F.row_number().over(Window.orderBy(*order))),
            batch.number,
        )

"""Consume the click log with per-partition stream time, so lateness is independent of micro-batch boundaries."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.actions import cached, run_concurrently
from clicktally.operators.clicks import (
    TimeSource,
    decode_events,
    clicks_from_events,
    with_seller,
)
from clicktally.operators.decode import rejected, require_valid
from clicktally.operators.lateness import (
    mark_late,
    compute_clock_progress,
    time_slot,
    with_stream_time,
)
from clicktally.operators.windows import WindowConfig
from clicktally.schemas import LONG, POSITION_SCHEMA, build_schema
from clicktally.sources.batches import Quarantine
from clicktally.sources.folders import create_literal_df
from clicktally.sources.logs import Log
from clicktally.sources.tables import RETENTION_S, estimate_size_bytes
from clicktally.streaming.progress import log_settings
from clicktally.streaming.running import (
    EVERY_SECOND,
    MicroBatch,
    Sink,
    Trigger,
    start_foreach_batch,
)
from clicktally.streaming.state import STREAM_TIME_SCHEMA, StateFolder

# Up to these sizes, a single task finishes faster than a shuffle can be scheduled.
_SINGLE_TASK_MAX_RECORDS = 20_000
_SINGLE_TASK_MAX_STATE_BYTES = 1 << 20


@dataclass(frozen=True)
class ClickSource:
    """A click log and its read options.

    Without a ``quarantine``, an invalid record fails its micro-batch before anything is written, and again
    on every restart. A partition with no clicks for ``idle_batches`` micro-batches no longer blocks eviction
    of windows from the active state; they are reloaded if it needs them later. ``partitions`` is the log's
    partition count, required only for distinct counts. ``key`` is an expression over ``record_key`` and the
    click fields that replaces the seller as the grouping key. State readers have ``retain_s`` seconds to finish.
    """

    log: Log
    quarantine: Quarantine | None = None
    time: TimeSource = TimeSource.RECORD
    partitions: int | None = None
    idle_batches: int = 300
    key: Column | None = None
    retain_s: float = RETENTION_S

    def __post_init__(self) -> None:
        if self.idle_batches < 1:
            raise ValueError(
                "a partition can be idle only after at least one micro-batch"
            )

    def events(self, state: StateFolder, fields: Sequence[str]) -> DataFrame:
        """Return the stream of decoded records, starting from the offsets set by the last reset of ``state``."""
        return decode_events(
            self.log.read_stream(state.start_offsets()), fields, self.time, self.key
        )

    def begin(
        self,
        job_name: str,
        state: StateFolder,
        windows: WindowConfig,
        sinks: Sequence[Sink],
    ) -> None:
        """Bind ``state`` to the configuration it depends on, and log the job settings."""
        time_source = TimeSource(self.time).value
        window_signature = (
            f"size{windows.size_ms}_advance{windows.step_ms}_grace{windows.grace_ms}"
        )
        key_suffix = (
            "" if self.key is None else f"_key{crc32(str(self.key).encode()):08x}"
        )
        state.claim(
            f"{job_name}_{window_signature}_by_{time_source}_time_idle{self.idle_batches}{key_suffix}"
        )
        log_settings(
            job=job_name,
            source=self.log,
            sinks=",".join(map(str, sinks)),
            state=state,
            window_ms=windows.size_ms,
            advance_ms=windows.step_ms,
            grace_ms=windows.grace_ms,
            time=time_source,
            key="seller_id" if self.key is None else self.key,
        )


class PartitionClock(NamedTuple):
    """A row of ``STREAM_TIME_SCHEMA``. Until a partition receives its first click, only its offset is tracked."""

    partition_id: int
    next_offset: int | None = None
    stream_time_ms: int | None = None
    quiet_batches: int | None = None

    def is_active(self, idle_batches: int) -> bool:
        return self.stream_time_ms is not None and self.quiet_batches < idle_batches

    def after(self, stats: Row | None) -> "PartitionClock":
        """Return the clock updated with the partition's micro-batch ``stats`` (None if it had no records)."""
        clock = (
            self if stats is None else self._replace(next_offset=stats.last_offset + 1)
        )
        if stats is not None and stats.clicks:
            return clock._replace(
                stream_time_ms=self.at_least(stats.newest_ms), quiet_batches=0
            )
        return (
            clock
            if self.stream_time_ms is None
            else clock._replace(quiet_batches=self.quiet_batches + 1)
        )

    def at_least(self, time_ms: int) -> int:
        return (
            time_ms
            if self.stream_time_ms is None
            else max(time_ms, self.stream_time_ms)
        )


@dataclass(frozen=True)
class StreamTimeBatch:
    """A micro-batch of clicks, with the partition clocks before and after it."""

    number: int
    label: str
    clicks: DataFrame
    saved_clocks: DataFrame
    """Each partition's previous clock, as a synthetic click with no seller that precedes the new records."""
    after: DataFrame
    arrivals: Sequence[Row]
    """Summary statistics for each partition that has records in the batch."""
    slowest_ms: int | None
    """Minimum stream time across all partitions, if the partition count is known and each has a stream time."""
    slowest_active_ms: int | None
    """Minimum stream time across partitions with recent clicks."""
    newcomer_ms: int | None
    """Earliest time at which a new or previously idle partition starts or resumes in this batch, if any."""
    caches: ExitStack

    def total(self, metric: str) -> int:
        """Return the batch total for ``metric``: ``records``, ``rejected`` or ``clicks``."""
        return _sum_metric(self.arrivals, metric)

    def marked_clicks(self, windows: WindowConfig) -> DataFrame:
        """Return the clicks annotated by ``mark_late``. ``windows`` must be the job's window configuration."""
        progress_df = compute_clock_progress(
            self.together(self.saved_clocks, self.clicks), windows
        )
        if self.total("records") > _SINGLE_TASK_MAX_RECORDS:
            self.caches.enter_context(cached(progress_df)).write.format("noop").mode(
                "append"
            ).save()
        return mark_late(self.clicks, windows, pace=progress_df)

    def timed_clicks(self) -> DataFrame:
        """Return the clicks with a ``stream_time_ms`` column."""
        return with_seller(
            with_stream_time(self.together(self.saved_clocks, self.clicks))
        )

    def together(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Union saved state with this batch's rows. If both are small, coalesce to one partition to avoid shuffles."""
        combined_df = state_df.unionByName(batch_df, allowMissingColumns=True)
        is_small = (
            self.total("records") <= _SINGLE_TASK_MAX_RECORDS
            and estimate_size_bytes(state_df) <= _SINGLE_TASK_MAX_STATE_BYTES
        )
        return combined_df.coalesce(1) if is_small else combined_df


class StreamTimeJob(ABC):
    """Base class for streaming jobs that compare each click with its partition's stream time.

    Micro-batches must consume each partition in offset order; order within a batch does not matter. The
    driver holds one clock per partition, just as Spark holds one offset; all other state is stored in tables.
    """

    _NAME: str
    _FIELDS: Sequence[str] = ("seller_id",)

    def __init__(
        self,
        source: ClickSource,
        state: str,
        windows: WindowConfig,
        sinks: Sequence[Sink] = (),
    ):
        self._source = source
        self._spark = source.log.spark
        self._state = StateFolder(self._spark, state)
        self._windows = windows
        self._sinks = sinks
        self._checkpoint = self._state.path_of("checkpoint")
        self._clocks = self._state.clocks(source.retain_s)
        self._latest_clocks: tuple[int, list[PartitionClock]] = (-1, [])

    @abstractmethod
    def _process(self, batch: StreamTimeBatch) -> None:
        """Update the job's tables and outputs. After a crash this is called again with the same batch."""

    def start(self, trigger: Trigger = EVERY_SECOND) -> StreamingQuery:
        """Start the query from its saved progress, or from the earliest record if there is none."""
        if self._checkpoint != self._state.path_of("checkpoint"):
            raise ValueError(
                "the state was reset after this job was made; make the job again"
            )
        self._source.begin(self._NAME, self._state, self._windows, self._sinks)
        return start_foreach_batch(
            self._source.events(self._state, self._FIELDS),
            self._checkpoint,
            self._handle,
            trigger,
        )

    def _clocks_after(self, batch_id: int) -> list[PartitionClock]:
        cached_batch_id, clocks = self._latest_clocks
        return (
            clocks
            if cached_batch_id == batch_id
            else [PartitionClock(*row) for row in self._clocks.read(batch_id).collect()]
        )

    def _handle(self, batch: MicroBatch) -> None:
        events_df = batch.rows
        idle_batches = self._source.idle_batches
        partition_stats = {
            row.partition_id: row
            for row in _summarize_partitions(events_df, self._windows).collect()
        }
        prev_clocks = {
            partition: PartitionClock(partition) for partition in partition_stats
        }
        prev_clocks |= {
            clock.partition_id: clock for clock in self._clocks_after(batch.number - 1)
        }
        self._check(events_df, prev_clocks, partition_stats)

        new_clocks = [
            clock.after(partition_stats.get(partition))
            for partition, clock in prev_clocks.items()
        ]
        stream_times = [
            clock.stream_time_ms
            for clock in new_clocks
            if clock.stream_time_ms is not None
        ]
        newly_active = [
            row
            for row in partition_stats.values()
            if row.clicks and not prev_clocks[row[0]].is_active(idle_batches)
        ]
        synthetic_clicks = [
            (partition, offset - 1, ms)
            for partition, offset, ms, _ in prev_clocks.values()
            if ms is not None
        ]
        with ExitStack() as caches:
            stream_time_batch = StreamTimeBatch(
                number=batch.number,
                label=batch.label,
                clicks=clicks_from_events(events_df),
                saved_clocks=create_literal_df(
                    self._spark,
                    synthetic_clicks,
                    build_schema(POSITION_SCHEMA, event_ms=LONG),
                ),
                after=create_literal_df(self._spark, new_clocks, STREAM_TIME_SCHEMA),
                arrivals=list(partition_stats.values()),
                slowest_ms=(
                    min(stream_times)
                    if stream_times and len(stream_times) == self._source.partitions
                    else None
                ),
                slowest_active_ms=min(
                    (c.stream_time_ms for c in new_clocks if c.is_active(idle_batches)),
                    default=None,
                ),
                newcomer_ms=min(
                    (
                        prev_clocks[row[0]].at_least(row.first_slot)
                        for row in newly_active
                    ),
                    default=None,
                ),
                caches=caches,
            )
            actions = [
                lambda: self._process(stream_time_batch),
                lambda: self._clocks.save(stream_time_batch.after, batch.number),
            ]
            if stream_time_batch.total("rejected"):
                actions.append(
                    lambda: self._source.quarantine.add(
                        rejected(events_df), batch.label
                    )
                )
            run_concurrently(events_df.sparkSession, *actions)
        self._latest_clocks = (batch.number, new_clocks)

    def _check(
        self,
        events_df: DataFrame,
        prev_clocks: dict[int, PartitionClock],
        partition_stats: dict[int, Row],
    ) -> None:
        """Validate the micro-batch before any writes, raising if it could produce incorrect counts."""
        for partition, row in partition_stats.items():
            if (
                prev_clocks[partition].next_offset is not None
                and row.first_offset < prev_clocks[partition].next_offset
            ):
                raise ValueError(
                    f"partition {partition} has a record below an offset that was already read"
                )
        if (
            self._source.partitions is not None
            and len(prev_clocks) > self._source.partitions
        ):
            raise ValueError(
                f"the source has {len(prev_clocks)} partitions, not {self._source.partitions}"
            )
        if (
            _sum_metric(partition_stats.values(), "rejected")
            and self._source.quarantine is None
        ):
            require_valid(events_df)


def _sum_metric(partition_stats: Iterable[Row], metric: str) -> int:
    return sum(row[metric] for row in partition_stats)


def _summarize_partitions(events_df: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return one row per partition with its offset range, record counts by type, and click time bounds."""
    is_click = F.col("reason").isNull() & F.col("seller_id").isNotNull()
    return (
        events_df.withColumn("event_ms", F.when(is_click, F.col("event_ms")))
        .groupBy("partition_id")
        .agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.count("reason").alias("rejected"),
            F.count("event_ms").alias("clicks"),
            F.min(time_slot(windows)).alias("first_slot"),
            F.max("event_ms").alias("newest_ms"),
        )
    )

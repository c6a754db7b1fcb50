"""Entry points that start the counter for a lateness policy, either standalone or with a publisher and consumer."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.lateness import LatenessPolicy
from clicktally.operators.windows import FIVE_SECOND_WINDOWS, WindowConfig
from clicktally.plans.count_table import CountTable
from clicktally.sources.batches import Quarantine
from clicktally.sources.logs import Log
from clicktally.streaming.aggregates import (
    start_keeping_counter,
    start_watermark_counter,
)
from clicktally.streaming.clocked import ClickSource
from clicktally.streaming.consumers import start_upserts
from clicktally.streaming.counter import ClickCounter, DistinctClickCounter
from clicktally.streaming.intake import (
    read_click_stream,
    start_publisher,
    start_quarantine,
)
from clicktally.streaming.running import EVERY_SECOND, Sink, Trigger
from clicktally.streaming.sinks import create_count_log_sink
from clicktally.streaming.state import StateFolder


def start_counting(
    source: ClickSource,
    state: str,
    sinks: Sequence[Sink],
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    *,
    lateness: LatenessPolicy = LatenessPolicy.STRICT,
    distinct: bool = False,
    trigger: Trigger = EVERY_SECOND,
) -> list[StreamingQuery]:
    """Count clicks from ``source`` per seller and window, and write every updated count to ``sinks``.

    If ``distinct`` is set, resent clicks are deduplicated. Returns all started queries.
    """
    lateness = LatenessPolicy(lateness)
    if lateness is LatenessPolicy.STRICT:
        counter_cls = DistinctClickCounter if distinct else ClickCounter
        return [counter_cls(source, state, sinks, windows).start(trigger)]
    if distinct:
        raise ValueError("counting resent clicks once needs strict lateness")
    state_dir = StateFolder(source.log.spark, state)
    source.begin(f"{lateness.value}_counts", state_dir, windows, sinks)
    start_counter = (
        start_watermark_counter
        if lateness is LatenessPolicy.WATERMARK
        else start_keeping_counter
    )
    checkpoint = state_dir.path_of("checkpoint")
    start_fns = [
        lambda: start_counter(
            read_click_stream(source, state_dir), checkpoint, sinks, windows, trigger
        )
    ]
    if source.quarantine is not None:
        start_fns.append(lambda: start_quarantine(source, state_dir, trigger))
    return _start_all(start_fns)


def start_live_counting(
    clicks: DataFrame,
    click_log: Log,
    count_log: Log,
    table: CountTable,
    state: str,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
) -> list[StreamingQuery]:
    """Stream typed clicks through ``click_log`` and ``count_log`` into ``table``, triggering each stage every second.

    Clicks are windowed by publish time. Returns the queries in pipeline order: publisher, counter
    and consumer.
    """
    source = ClickSource(click_log, Quarantine(click_log.spark, f"{state}/quarantine"))
    return _start_all(
        [
            lambda: start_publisher(clicks, click_log, f"{state}/publisher"),
            ClickCounter(
                source, f"{state}/counter", [create_count_log_sink(count_log)], windows
            ).start,
            lambda: start_upserts(count_log, table, f"{state}/consumer"),
        ]
    )


def _start_all(
    start_fns: Sequence[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start the queries in order. If one fails to start, stop those already running."""
    queries = []
    with ExitStack() as cleanup_stack:
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries

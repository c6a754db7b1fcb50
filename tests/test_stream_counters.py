"""Tests for the streaming counters: batching, restarts, crash recovery, resets and state. Corrupt records are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicktally.operators.changelog import (
    audit_repeated_updates,
    latest_counts,
    read_updates,
)
from clicktally.operators.lateness import LatenessPolicy
from clicktally.operators.windows import WindowConfig
from clicktally.queries.counts import seller_window_counts
from clicktally.queries.lateness import record_accounting
from clicktally.queries.stream_counts import counter_progress
from clicktally.schemas import COUNT_RECORD_SCHEMA, OFFSET_COMMIT_SCHEMA
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.logs import FolderLog
from clicktally.streaming.application import start_counting
from clicktally.streaming.clocked import ClickSource
from clicktally.streaming.counter import (
    PARTITION_COUNT_SCHEMA,
    FinalCounter,
    read_current_counts,
    open_windows,
    read_progress,
)
from clicktally.streaming.positions import commit_positions, reset, take_over
from clicktally.streaming.running import AS_FAST_AS_POSSIBLE, drain_and_stop
from clicktally.streaming.sessions import SessionTracker
from clicktally.streaming.sinks import create_count_log_sink, create_report_sink
from clicktally.streaming.state import StateFolder
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_counts, collect_rows
from tests.support.rows import (
    Click,
    GrowingLog,
    read_files,
    create_dataframe,
    record,
    run_micro_batches,
)
from tests.support.traffic import BATCH_SPLITTERS, generate_out_of_order_clicks

CLICKS = generate_out_of_order_clicks()


class CounterHarness:
    """Test harness with a click log, a count log and a state directory. Each ``run`` call restarts the counter."""

    def __init__(self, spark, work):
        self.spark, self.state = spark, f"{work}/state"
        self.clicks = GrowingLog(spark, f"{work}/clicks")
        self.counts = FolderLog(spark, f"{work}/counts", COUNT_RECORD_SCHEMA).create()
        self.source = ClickSource(self.clicks)
        self.sinks = [create_count_log_sink(self.counts)]

    def start(self, **options):
        return start_counting(
            self.source, self.state, self.sinks, trigger=AS_FAST_AS_POSSIBLE, **options
        )

    def run(self, *batches, **options):
        (query,) = self.start(**options)
        run_micro_batches(query, self.clicks, batches)

    def updates(self):
        return read_updates(self.counts.read())

    def published(self):
        return collect_counts(latest_counts(self.updates()))

    def saved(self, name):
        return self.spark.read.parquet(
            StateFolder(self.spark, self.state).path_of(name)
        )


@pytest.fixture
def app(spark, work):
    return CounterHarness(spark, work)


@pytest.mark.parametrize("cut", BATCH_SPLITTERS)
@pytest.mark.parametrize(
    "size, step, grace", [(5_000, 5_000, 0), (30_000, 5_000, 10_000)]
)
def test_counts_are_independent_of_batch_boundaries(spark, app, cut, size, step, grace):
    app.run(*BATCH_SPLITTERS[cut](CLICKS), windows=WindowConfig(size, step, grace))
    assert app.published() == by_hand.window_counts(CLICKS, size, step, grace)
    assert app.published() == collect_counts(read_current_counts(spark, app.state))
    assert (
        audit_repeated_updates(app.updates()).filter("repeated_updates > 0").isEmpty()
    )


def test_publishes_and_reports_only_changed_counts(spark, app, work):
    app.sinks.append(create_report_sink(f"{work}/report"))
    app.run([Click(0, 0, 0), Click(0, 1, 1), Click(0, 2, 2, "B")], [Click(1, 0, 3)])
    assert_rows_equal(
        app.updates().select("seller_id", "count"), [("A", 2), ("B", 1), ("A", 3)]
    )
    window = "Window: 1970-01-01T00:00:00Z to 1970-01-01T00:00:05Z"
    expected_lines = [
        (f"[AGGREGATION] Seller: {seller} | Count: {n} | {window}",)
        for seller, n in ("A2", "B1", "A3")
    ]
    assert_rows_equal(spark.read.text(f"{work}/report").select("value"), expected_lines)


def test_restart_resumes_open_windows_without_reopening_closed_ones(app, work):
    app.run([Click(0, 0, 1_000), Click(0, 1, 6_000)])
    app.clicks.add([Click(0, 2, 2_000), Click(0, 3, 5_500)])
    app.run()
    assert app.published() == {("A", 0): 1, ("A", 5_000): 2}

    files_before = read_files(f"{work}/counts")
    app.run()
    assert read_files(f"{work}/counts") == files_before


@pytest.mark.parametrize("lateness", [LatenessPolicy.STRICT, LatenessPolicy.WATERMARK])
@pytest.mark.parametrize("written_first", [True, False])
def test_updates_are_published_exactly_once_after_crash(app, lateness, written_first):
    (publish,) = app.sinks

    def failing_sink(updates_df, batch_label):
        if written_first:
            publish(updates_df, batch_label)
        raise InterruptedError

    app.sinks = [failing_sink]
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        app.run([Click(0, 0, 1_000)], lateness=lateness)
    app.sinks = [publish]
    app.run([Click(0, 1, 1_001)], lateness=lateness)
    assert [
        row["count"] for row in app.updates().orderBy("record_offset").collect()
    ] == [1, 2]


@pytest.mark.parametrize(
    "options", [{"distinct": True}, {"lateness": LatenessPolicy.KEEP}]
)
def test_cache_eviction_mid_batch_does_not_affect_counts(spark, app, options):
    (publish,), java_context = app.sinks, spark.sparkContext._jsc

    def evict_cache_then_publish(updates_df, batch_label):
        for rdd_id in java_context.getPersistentRDDs():
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        publish(updates_df, batch_label)

    app.source, app.sinks = ClickSource(app.clicks, partitions=2), [
        evict_cache_then_publish
    ]
    app.run([Click(0, 0, 1), Click(1, 0, 2)], [Click(0, 1, 3)], **options)
    assert [
        row["count"] for row in app.updates().orderBy("record_offset").collect()
    ] == [2, 3]


@pytest.mark.parametrize("lateness", [LatenessPolicy.STRICT, LatenessPolicy.KEEP])
def test_bad_record_blocks_counter_without_quarantine(app, lateness):
    batches = [[Click(0, 0, 0)], [record(0, 1, 0, b"[]"), Click(0, 2, 0)]]
    for new_batches in (batches, []):
        with pytest.raises(
            StreamingQueryException, match="partition 0, offset 1: not_object"
        ):
            app.run(*new_batches, lateness=lateness)
        assert app.published() == {("A", 0): 1}


@pytest.mark.parametrize("lateness", list(LatenessPolicy))
def test_bad_records_and_null_sellers_do_not_close_windows(spark, app, work, lateness):
    app.source = ClickSource(app.clicks, Quarantine(spark, f"{work}/bad"))
    app.clicks.add(
        [record(0, 0, 99_000, b"{", "key"), Click(0, 1, 99_000, None), Click(0, 2, 1)]
    )
    drain_and_stop(*app.start(lateness=lateness))
    assert app.published() == {("A", 0): 1}
    quarantined_df = app.source.quarantine.read().select(
        "record_key", "record_value", "reason"
    )
    assert_rows_equal(quarantined_df, [("key", b"{", "malformed")])


def test_counter_fails_on_out_of_order_offsets(app):
    with pytest.raises(
        StreamingQueryException, match="below an offset that was already read"
    ):
        app.run([Click(0, 5, 0)], [Click(0, 4, 0)])


def test_window_is_evicted_from_state_once_all_partitions_pass_grace_period(spark, app):
    window_config = WindowConfig(grace_ms=10_000)
    app.run(
        [Click(0, 0, 0), Click(0, 1, 15_000), Click(1, 0, 14_999)],
        windows=window_config,
    )
    assert (
        app.saved("counts/batch=0000000000/status=open")
        .filter("window_start = 0")
        .count()
        == 1
    )

    app.run(
        [Click(1, 1, 4_000), Click(1, 2, 15_000), Click(1, 3, 4_000)],
        windows=window_config,
    )
    assert (
        app.saved("counts/batch=0000000001/status=open")
        .filter("window_start = 0")
        .isEmpty()
    )
    assert_rows_equal(
        read_current_counts(spark, app.state).filter("window_start = 0"),
        [("A", 2, 0, 5_000, 1)],
    )


def test_idle_partition_does_not_block_state_eviction_or_lose_counts(spark, app):
    app.source = ClickSource(app.clicks, idle_batches=1)
    app.run([Click(0, 0, 0), Click(1, 0, 1)], [Click(0, 1, 5_000), Click(0, 2, 60_000)])
    assert_rows_equal(
        app.saved("counts/batch=0000000001/status=open").select("window_start"),
        [(60_000,)],
    )
    assert_rows_equal(
        open_windows(spark, app.state).select("partition_id", "window_start"),
        [(0, 60_000), (1, 0)],
    )

    app.run([Click(1, 1, 2)], [Click(1, 2, 5_001)])
    assert app.published() == {("A", 0): 3, ("A", 5_000): 2, ("A", 60_000): 1}
    assert collect_counts(read_current_counts(spark, app.state)) == app.published()


def test_open_windows_reads_only_from_state(spark, app):
    assert open_windows(spark, app.state).isEmpty()
    app.run(
        [
            Click(0, 0, 0),
            Click(0, 1, 7_000),
            Click(0, 2, 6_000),
            Click(1, 0, 1, "B"),
            Click(2, 0, 9, None),
        ]
    )
    files_before = read_files(app.state)
    open_windows_df = open_windows(spark, app.state)
    assert_rows_equal(
        open_windows_df, [(0, "A", 2, 5_000, 10_000, 7_000), (1, "B", 1, 0, 5_000, 1)]
    )
    assert all(app.state in path for path in open_windows_df.inputFiles())
    assert read_files(app.state) == files_before


def test_config_change_requires_reset_and_replays_from_start(app):
    app.run([Click(0, 0, 6_000), Click(0, 1, 0)])
    with pytest.raises(ValueError, match="reset it"):
        app.run(windows=WindowConfig(10_000))
    log_before = read_files(app.clicks.path)
    reset(app.clicks, app.state)
    app.run(windows=WindowConfig(10_000))
    assert collect_counts(read_current_counts(app.spark, app.state)) == {("A", 0): 2}
    assert app.published()["A", 0] == 2
    assert read_files(app.clicks.path) == log_before


def test_reset_to_timestamp_clears_stream_times(app):
    app.run(
        [
            Click(0, 0, 0),
            Click(0, 1, 9_000),
            Click(0, 2, 10_000, None),
            Click(0, 3, 1),
            Click(1, 0, 2),
        ]
    )
    reset(app.clicks, app.state, time_ms=10_000)
    app.run()
    assert collect_counts(read_current_counts(app.spark, app.state)) == {("A", 0): 1}


def test_counter_resumes_from_committed_offsets_and_commits_new_ones(spark, app, work):
    commits = [
        ("old", 0, 3, 1),
        ("old", 0, 2, 2),
        ("old", 1, 9, 1),
        ("old", 1, None, 2),
        ("other", 2, 9, 1),
    ]
    take_over(create_dataframe(spark, commits, OFFSET_COMMIT_SCHEMA), "old", app.state)
    app.run(
        [
            Click(0, 1, 99_000),
            Click(0, 2, 0),
            Click(1, 0, 0),
            Click(2, 0, 0),
            Click(2, 7, 0, None),
        ]
    )
    commit_positions(spark, app.state, "new", f"{work}/commits")
    assert app.published() == {("A", 0): 3}
    assert_rows_equal(
        spark.read.parquet(f"{work}/commits").drop("commit_ts"),
        [("new", 0, 3), ("new", 1, 1), ("new", 2, 8)],
    )


@pytest.mark.parametrize("cut", BATCH_SPLITTERS)
def test_deduplicates_clicks_across_partitions_and_restarts(app, cut):
    app.source = ClickSource(app.clicks, partitions=3)
    for batch in BATCH_SPLITTERS[cut](CLICKS):
        app.run(batch, distinct=True)
    dedup_keys = {
        (click.seller, start, click.ms, click.ad)
        for click, start in by_hand.counted(CLICKS)
    }
    assert (
        app.published()
        == Counter(key[:2] for key in dedup_keys)
        != by_hand.window_counts(CLICKS)
    )

    min_stream_time = min(
        {
            click.partition: stream_time
            for click, stream_time in by_hand.with_clock(CLICKS)
        }.values()
    )
    dedup_state_df = app.saved("seen/batch=0000000002/status=open").select(
        "seller_id", "window_start", "event_ms", "ad_id"
    )
    assert_rows_equal(
        dedup_state_df, [key for key in dedup_keys if key[1] + 5_000 > min_stream_time]
    )


def test_distinct_count_requires_correct_partition_count(app):
    with pytest.raises(ValueError, match="number of partitions"):
        app.run(distinct=True)
    app.source = ClickSource(app.clicks, partitions=1)
    with pytest.raises(StreamingQueryException, match="has 2 partitions, not 1"):
        app.run([Click(0, 0, 0), Click(1, 0, 0)], distinct=True)


def test_final_counts_are_appended_once_as_windows_close(spark, app, work):
    final_counts_table, processed_clicks, emitted = (
        BatchTable(spark, f"{work}/finals", PARTITION_COUNT_SCHEMA),
        [],
        [],
    )
    for batch in BATCH_SPLITTERS["in_step"](CLICKS):
        run_micro_batches(
            FinalCounter(app.source, app.state, [final_counts_table.append]).start(
                AS_FAST_AS_POSSIBLE
            ),
            app.clicks,
            [batch],
        )
        processed_clicks += batch
        stream_times = {
            click.partition: stream_time
            for click, stream_time in by_hand.with_clock(processed_clicks)
        }
        closed_counts = Counter(
            (click.partition, click.seller, start)
            for click, start in by_hand.counted(processed_clicks)
            if start + 5_000 <= stream_times[click.partition]
        )
        assert set(emitted) < set(emitted := collect_rows(final_counts_table.read()))
        assert sorted(emitted) == sorted(
            (p, seller, n, s, s + 5_000) for (p, seller, s), n in closed_counts.items()
        )


@pytest.mark.parametrize("cut", BATCH_SPLITTERS)
def test_session_table_is_updated_after_each_batch(app, cut):
    processed_clicks = []
    for batch in BATCH_SPLITTERS[cut](CLICKS):
        tracker = SessionTracker(app.source, app.state, gap_ms=5_000)
        run_micro_batches(tracker.start(AS_FAST_AS_POSSIBLE), app.clicks, [batch])
        processed_clicks += batch
        on_time_clicks = [
            click
            for click, stream_time in by_hand.with_clock(processed_clicks)
            if stream_time - click.ms <= 5_000
        ]
        assert_rows_equal(tracker.sessions(), by_hand.sessions(on_time_clicks, 5_000))


def test_session_stays_open_while_on_time_click_can_extend_it(app):
    tracker = SessionTracker(app.source, app.state, gap_ms=10)
    run_micro_batches(
        tracker.start(AS_FAST_AS_POSSIBLE),
        app.clicks,
        [[Click(0, 0, 0), Click(0, 1, 20)], [Click(0, 2, 10)]],
    )
    assert_rows_equal(tracker.sessions(), [("A", 0, 20, 3)])


def test_watermark_advances_between_batches_and_evicts_closed_windows(spark, app):
    event_times_per_batch = [[1_000, 6_000, 2_000], [5_500], [4_000, 7_000]]
    batches = [
        [Click(0, 3 * i + j, ms) for j, ms in enumerate(times)]
        for i, times in enumerate(event_times_per_batch)
    ]
    app.run(*batches, lateness=LatenessPolicy.WATERMARK)
    assert app.published() == {("A", 0): 2, ("A", 5_000): 3}
    assert (
        spark.read.format("statestore")
        .load(StateFolder(spark, app.state).path_of("checkpoint"))
        .count()
        == 1
    )


def test_single_click_batch_runs_bounded_number_of_spark_jobs(spark, app):
    (query,), job_counts = app.start(), []
    for offset in range(3):
        app.clicks.add([Click(0, offset, offset)])
        query.processAllAvailable()
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        )
    query.stop()
    assert 0 < job_counts[2] - job_counts[1] <= 9


def test_idle_partition_does_not_grow_dedup_state_rewritten_per_batch(app):
    app.source = ClickSource(app.clicks, partitions=2, idle_batches=1)
    hourly_batches = [
        [Click(0, 10 * hour + n, 3_600_000 * hour + n) for n in range(10)]
        for hour in range(3)
    ]
    app.run([Click(1, 0, 0), *hourly_batches[0]], *hourly_batches[1:], distinct=True)
    assert [
        app.saved(f"seen/batch={batch_id:010d}/status=open").count()
        for batch_id in range(3)
    ] == [10, 10, 10]

    app.run([Click(1, 1, 3_600_001), Click(1, 2, 3_600_099)], distinct=True)
    assert app.published() == {("A", 0): 10, ("A", 3_600_000): 11, ("A", 7_200_000): 10}


def test_custom_key_determines_which_clicks_count_and_advance_stream_time(app):
    app.source = ClickSource(app.clicks, partitions=1, key=F.col("ad_id"))
    clicks = [
        Click(0, 0, 9_000, "A", None),
        Click(0, 1, 0, None, "x"),
        Click(0, 2, 0, "B", "x"),
    ]
    app.run([*clicks, Click(0, 3, 0, "B", "x")], distinct=True)
    assert_rows_equal(app.counts.read().select("record_key"), [("x@0",)])
    assert app.published() == {("x", 0): 2}
    app.source = ClickSource(app.clicks, partitions=1, key=F.col("record_key"))
    with pytest.raises(ValueError, match="reset it"):
        app.run(distinct=True)


def test_writes_one_progress_row_per_batch_even_on_retry(spark, app, work):
    (publish,), app.source = app.sinks, ClickSource(
        app.clicks, Quarantine(spark, f"{work}/bad")
    )

    def failing_sink(*_):
        raise InterruptedError

    app.sinks = [failing_sink]
    first_batch = [
        Click(0, 0, 5_000),
        Click(0, 1, 5_001),
        Click(0, 2, 0),
        Click(0, 3, 0, None),
        record(0, 4, 0, b"{"),
    ]
    with pytest.raises(StreamingQueryException):
        app.run(first_batch)
    app.sinks = [publish]
    app.run([Click(0, 5, 1)])
    assert_rows_equal(
        read_progress(spark, app.state), [(0, 5, 1, 1, 1, 2, 1), (1, 1, 0, 0, 1, 0, 0)]
    )


def test_progress_totals_match_record_accounting(spark, data_dir):
    (progress,) = counter_progress(spark, data_dir).collect()
    assert progress[1:6] == tuple(
        record_accounting(spark, data_dir).drop("partition_id").groupBy().sum().first()
    )
    assert progress.batches > 1
    assert (
        seller_window_counts(spark, data_dir).count()
        <= progress.updates
        == progress.logged_updates
    )

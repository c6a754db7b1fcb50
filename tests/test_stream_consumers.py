"""Tests for the streaming jobs upstream and downstream of the counter, restarted between batches. Corrupt records are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from clicktally.operators.changelog import read_updates
from clicktally.operators.clicks import clicks_from_archive
from clicktally.plans.count_table import CountTable
from clicktally.plans.ingest import open_click_table
from clicktally.schemas import (
    ARCHIVED_CLICK_SCHEMA,
    COUNT_RECORD_SCHEMA,
    WINDOW_COUNT_SCHEMA,
)
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.logs import FolderLog
from clicktally.streaming.aggregates import start_watermark_counter
from clicktally.streaming.alerts import (
    THRESHOLD_ALERT_SCHEMA,
    InactivityMonitor,
    start_threshold_alerts,
)
from clicktally.streaming.consumers import CountMonitor, Leaderboard, start_upserts
from clicktally.streaming.intake import start_ingest, start_landing
from clicktally.streaming.running import AVAILABLE_NOW
from tests.support.compare import assert_rows_equal, collect_counts, collect_rows
from tests.support.rows import Click, GrowingLog, count_record, record

DAY = 86_400_000
UPDATE_BATCHES = [
    [
        count_record(1, 1, "A", 0, 12),
        count_record(1, 0, "A", 0, 10),
        count_record(0, 0, "B", DAY, 9),
    ],
    [
        count_record(1, 2, "A", 0, 2),
        count_record(1, 3, "A", DAY, 3),
        record(2, 0, 0, "foreign"),
    ],
    [
        count_record(0, 1, "A", 0, 50),
        count_record(0, 2, "B", DAY, 11),
        count_record(0, 3, "C", 0, 5),
    ],
]


@pytest.fixture
def count_log(spark, work):
    return GrowingLog(spark, f"{work}/log", COUNT_RECORD_SCHEMA)


def test_landing_copies_each_record_once(spark, work):
    log = GrowingLog(spark, f"{work}/log")
    for batch in (
        [record(0, 0, -1, None)],
        [record(0, 1, 0, b"\xff"), Click(1, 0, 0)],
        [],
    ):
        start_landing(
            log.add(batch), f"{work}/landed", f"{work}/state", AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{work}/landed"), collect_rows(log.read()))


def test_failed_ingest_resumes_once_quarantine_is_configured(spark, work):
    log = GrowingLog(spark, f"{work}/log")
    click_table = open_click_table(spark, f"{work}/clicks")

    def run_ingest(quarantine=None):
        start_ingest(
            log, click_table, f"{work}/state", quarantine, AVAILABLE_NOW
        ).awaitTermination()

    log.add([Click(0, 0, 0)])
    run_ingest()
    log.add([Click(0, 1, 0), record(0, 2, 0, b""), Click(0, 3, 0)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="partition 0, offset 2: malformed"
        ):
            run_ingest()
        assert_rows_equal(click_table.read().select("record_offset"), [(0,)])
    run_ingest(Quarantine(spark, f"{work}/bad"))
    assert_rows_equal(click_table.read().select("record_offset"), [(0,), (1,), (3,)])


def test_upserts_keep_latest_update_per_window(spark, work, count_log):
    table = CountTable(spark, f"{work}/table")
    for batch in UPDATE_BATCHES:
        start_upserts(
            count_log.add(batch), table, f"{work}/state", AVAILABLE_NOW
        ).awaitTermination()
    assert collect_counts(table.read()) == {
        ("A", 0): 2,
        ("A", DAY): 3,
        ("B", DAY): 11,
        ("C", 0): 5,
    }


def test_leaderboard_is_updated_after_each_batch(spark, work, count_log):
    expected_rankings = [
        [(1, "A", 12, 1), (2, "B", 9, 1)],
        [(1, "B", 9, 1), (2, "A", 5, 2)],
        [(1, "B", 11, 1), (2, "A", 5, 2)],
    ]
    for batch, expected in zip(UPDATE_BATCHES, expected_rankings, strict=True):
        leaderboard = Leaderboard(spark, f"{work}/state", size=2)
        leaderboard.start(count_log.add(batch), AVAILABLE_NOW).awaitTermination()
        assert_rows_equal(leaderboard.read(), expected)


def test_monitor_forwards_all_records_and_reports_each_update(spark, work, count_log):
    target = FolderLog(spark, f"{work}/out", COUNT_RECORD_SCHEMA)
    monitor = CountMonitor(spark, f"{work}/state")
    for batch in UPDATE_BATCHES:
        monitor.start(
            count_log.add(batch), target, f"{work}/report", AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(target.read(), collect_rows(count_log.read()))
    assert spark.read.text(f"{work}/report").count() == 8
    assert_rows_equal(
        monitor.metrics().groupBy("batch_number").sum("reported"),
        [(0, 3), (1, 2), (2, 3)],
    )
    assert_rows_equal(
        monitor.totals(),
        [(0, 4, 4, 50, DAY), (1, 4, 4, 12, DAY), (2, 1, 0, None, None)],
    )


def test_threshold_alert_fires_immediately_and_only_once(spark, work, count_log):
    alerts = BatchTable(spark, f"{work}/alerts", THRESHOLD_ALERT_SCHEMA)
    expected = []
    replayed_batch = [count_record(1, 4, "A", 0, 10), count_record(0, 4, "B", DAY, 12)]
    alerts_per_batch = [
        [(1, "A", 0, 0, 10)],
        [],
        [(0, "A", 0, 1, 50), (0, "B", DAY, 2, 11)],
        [],
    ]
    for batch, new_alerts in zip(
        [*UPDATE_BATCHES, replayed_batch], alerts_per_batch, strict=True
    ):
        updates_df = read_updates(count_log.add(batch).read_stream())
        start_threshold_alerts(
            updates_df, f"{work}/state", [alerts.append], trigger=AVAILABLE_NOW
        ).awaitTermination()
        expected += new_alerts
        assert_rows_equal(alerts.read(), expected)


def test_inactivity_alert_fires_as_arrival_time_advances_and_resolves_on_next_click(
    spark, work
):
    log = GrowingLog(spark, f"{work}/log", ARCHIVED_CLICK_SCHEMA)
    expected = []
    steps = [
        ([("A", 0), ("A", 0), ("B", 100)], []),
        ([(None, 900)], []),
        ([("B", 101)], [("A", 0, None)]),
        ([("B", 201)], []),
        ([("A", 250), ("A", 351)], [("A", 0, 250), ("A", 250, 351), ("B", 201, None)]),
    ]
    for arrivals, new_notices in steps:
        log.add(
            [
                Click(0, 0, 0, seller).archived(arrival_ms)
                for seller, arrival_ms in arrivals
            ]
        )
        monitor = InactivityMonitor(spark, f"{work}/state", limit_ms=100)
        monitor.start(
            clicks_from_archive(log.read_stream()), AVAILABLE_NOW
        ).awaitTermination()
        expected += new_notices
        assert_rows_equal(monitor.notices(), expected)
    assert_rows_equal(
        monitor.silences(), [("A", 0, 250), ("A", 250, 351), ("B", 201, None)]
    )


def test_leaderboard_is_idempotent_on_batch_retry(spark, work, count_log, monkeypatch):
    merge_updates = CountTable.merge_updates

    def merge_then_crash(table, updates):
        merge_updates(table, updates)
        raise InterruptedError

    for batch in UPDATE_BATCHES[:2]:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CountTable, "merge_updates", merge_then_crash)
            Leaderboard(spark, f"{work}/state").start(
                count_log.add(batch), AVAILABLE_NOW
            ).awaitTermination()
        Leaderboard(spark, f"{work}/state").start(
            count_log, AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(
        Leaderboard(spark, f"{work}/state").read(), [(1, "B", 9, 1), (2, "A", 5, 2)]
    )


def test_alert_state_has_no_timestamp_columns(spark, work, count_log):
    updates_df = read_updates(count_log.add(UPDATE_BATCHES[0]).read_stream())
    query = start_threshold_alerts(
        updates_df, f"{work}/state", [], trigger=AVAILABLE_NOW
    )
    query.awaitTermination()
    state_df = spark.read.format("statestore").load(f"{work}/state")
    assert state_df.count() == 1 and "timestamp" not in state_df.schema.simpleString()


def test_watermark_counter_counts_on_time_clicks_before_epoch(spark, work):
    log = GrowingLog(spark, f"{work}/log", ARCHIVED_CLICK_SCHEMA)
    updates_table = BatchTable(spark, f"{work}/updates", WINDOW_COUNT_SCHEMA)
    for batch in ([Click(0, 0, -9 * DAY), Click(0, 1, -1)], [Click(0, 2, -1)]):
        clicks_df = clicks_from_archive(
            log.add([click.archived(0) for click in batch]).read_stream()
        )
        start_watermark_counter(
            clicks_df, f"{work}/state", [updates_table.append], trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(
        updates_table.read().select("window_start", "count"),
        [(-9 * DAY, 1), (-5_000, 1), (-5_000, 2)],
    )

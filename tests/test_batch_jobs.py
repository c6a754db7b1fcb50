"""Tests for batch job outputs and idempotency. All corrupt records here are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from clicktally.functions.times import DAY_MS, HOUR_MS
from clicktally.operators.changelog import latest_counts, read_updates
from clicktally.operators.clicks import clicks_from_archive
from clicktally.operators.decode import BadRecordError
from clicktally.operators.lateness import LatenessPolicy
from clicktally.operators.log_health import drop_copies
from clicktally.operators.windows import WindowConfig
from clicktally.plans import counting
from clicktally.plans.archiving import archive_consumed_records
from clicktally.plans.count_log import compact, materialize_counts, repair
from clicktally.plans.count_table import CountTable
from clicktally.plans.counting import count_click_log, split_by_lateness
from clicktally.plans.hourly import HourlyCounts
from clicktally.plans.ingest import (
    open_click_table,
    ingest,
    recover_unknown_field_records,
)
from clicktally.plans.publishing import RECEIPT_SCHEMA, send_with_receipts
from clicktally.queries.publishing import delivery_receipts, publish_clicks
from clicktally.schemas import (
    ARCHIVED_CLICK_SCHEMA,
    CLICK_SCHEMA,
    CLICK_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    WINDOW_COUNT_SCHEMA,
)
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import FolderLog
from tests.support.compare import assert_rows_equal, collect_counts, collect_rows
from tests.support.rows import (
    Click,
    GrowingLog,
    count_record,
    read_files,
    create_dataframe,
    record,
)

MIXED_RECORDS = [
    Click(0, 0, 6_000).record(),
    record(0, 1, 7_000, b'{"seller_id":"B","added":1}', "B"),
    record(0, 2, 7_000, b'{"timestamp":[],"added":1}'),
    record(0, 3, 7_000, b"\xff"),
    Click(0, 4, 1_000).record(),
]


def _create_archive_df(spark, clicks):
    return create_dataframe(
        spark, [click.archived() for click in clicks], ARCHIVED_CLICK_SCHEMA
    )


def _counts(spark, counts):
    return create_dataframe(
        spark,
        [
            (seller, count, start, start + 5_000)
            for (seller, start), count in counts.items()
        ],
        WINDOW_COUNT_SCHEMA,
    )


def _create_updates_df(spark, *records):
    return read_updates(create_dataframe(spark, records, COUNT_RECORD_SCHEMA))


def test_strict_ingest_reports_first_bad_record_and_writes_nothing(spark, work):
    with pytest.raises(BadRecordError, match="partition 0, offset 1: unknown_field"):
        ingest(
            create_dataframe(spark, MIXED_RECORDS, CLICK_RECORD_SCHEMA),
            open_click_table(spark, work),
            "load",
        )
    assert read_files(work) == {}


def test_ingest_quarantines_raw_records_idempotently(spark, work):
    records_df = create_dataframe(spark, MIXED_RECORDS, CLICK_RECORD_SCHEMA)
    quarantine = Quarantine(spark, f"{work}/bad")
    click_table = open_click_table(spark, f"{work}/clicks")
    for _ in range(2):
        ingest(records_df, click_table, "load", quarantine)
    assert_rows_equal(
        quarantine.read().select(*CLICK_RECORD_SCHEMA.names),
        collect_rows(records_df.filter("record_offset in (1, 2, 3)")),
    )
    assert_rows_equal(click_table.read().select("record_offset"), [(0,), (4,)])


def test_recovery_moves_records_exactly_once_after_interruption(
    spark, work, monkeypatch
):
    click_table = open_click_table(spark, f"{work}/clicks")
    quarantine = Quarantine(spark, f"{work}/bad")
    ingest(
        create_dataframe(spark, MIXED_RECORDS, CLICK_RECORD_SCHEMA),
        click_table,
        "load",
        quarantine,
    )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quarantine, "release", simulate_crash)
        recover_unknown_field_records(quarantine, click_table)
    assert_rows_equal(
        recover_unknown_field_records(quarantine, click_table).select("seller_id"),
        [("B",)],
    )
    assert_rows_equal(click_table.read().select("record_offset"), [(0,), (1,), (4,)])
    assert_rows_equal(quarantine.read().select("record_offset"), [(2,), (3,)])

    files_before = read_files(work)
    assert recover_unknown_field_records(quarantine, click_table).isEmpty()
    assert read_files(work) == files_before


def test_batch_count_respects_window_size_and_lateness_policy(spark, work):
    log = GrowingLog(spark, f"{work}/log").add(MIXED_RECORDS)
    quarantine = Quarantine(spark, f"{work}/bad")

    def run_count(output_name, **options):
        return collect_counts(count_click_log(log, f"{work}/{output_name}", **options))

    assert run_count("strict", quarantine=quarantine) == {("A", 5_000): 1}
    assert run_count("keep", quarantine=quarantine, lateness=LatenessPolicy.KEEP) == {
        ("A", 0): 1,
        ("A", 5_000): 1,
    }
    assert run_count("long", quarantine=quarantine, windows=WindowConfig(10_000)) == {
        ("A", 0): 2
    }
    assert quarantine.read().count() == 3
    with pytest.raises(BadRecordError):
        run_count("unguarded")
    with pytest.raises(Exception, match="already exists"):
        run_count("strict", quarantine=quarantine)


def test_late_and_on_time_clicks_are_written_to_separate_partitions(spark, work):
    split_by_lateness(
        clicks_from_archive(
            _create_archive_df(spark, [Click(0, 0, 5_000), *[Click(0, 1, 0)] * 2])
        ),
        f"{work}/out",
    )
    assert_rows_equal(
        spark.read.parquet(f"{work}/out/is_late=false").select("record_offset"), [(0,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{work}/out/is_late=true").select("record_offset"),
        [(1,), (1,)],
    )


def test_backfill_overwrites_only_requested_date_range(spark, work):
    table = CountTable(spark, work)
    table.backfill(
        _create_archive_df(spark, [Click(0, day, day * DAY_MS) for day in range(4)])
    )
    revised_clicks = [
        Click(0, offset, event_ms, "B")
        for offset, event_ms in enumerate([0, DAY_MS - 1, 2 * DAY_MS - 1, 3 * DAY_MS])
    ]
    for _ in range(2):
        table.backfill(
            _create_archive_df(spark, revised_clicks),
            first=date(1970, 1, 2),
            last=date(1970, 1, 3),
        )
        assert collect_counts(table.read()) == {
            ("A", 0): 1,
            ("B", 2 * DAY_MS - 5_000): 1,
            ("A", 3 * DAY_MS): 1,
        }


def test_merge_upserts_out_of_order_updates_without_rewriting_other_days(spark, work):
    table = CountTable(spark, work)
    table.load(_counts(spark, {("A", 0): 9, ("B", 0): 1, ("A", DAY_MS): 4}))
    unaffected_files = table.read([date(1970, 1, 2)]).inputFiles()
    newer = count_record(1, 0, "A", 0, 2)
    older = count_record(0, 5, "A", 0, 30)
    for batch in ([newer], [older, count_record(0, 6, "C", 0, 1)], [newer], []):
        table.merge_updates(_create_updates_df(spark, *batch))
    assert collect_counts(table.read()) == {
        ("A", 0): 2,
        ("B", 0): 1,
        ("C", 0): 1,
        ("A", DAY_MS): 4,
    }
    assert table.read([date(1970, 1, 2)]).inputFiles() == unaffected_files


def test_corrections_are_idempotent_and_insert_missing_windows(spark, work):
    table = CountTable(spark, work)
    table.load(_counts(spark, {("A", 0): 3, ("B", 0): 1}))
    for late_counts in (
        {("A", 0): 1},
        {("A", 0): 2, ("C", 0): 5},
        {("A", 0): 2, ("C", 0): 5},
    ):
        table.correct(_counts(spark, late_counts))
    assert_rows_equal(
        table.read().select("seller_id", "count", "late_count"),
        [("A", 5, 2), ("B", 1, 0), ("C", 5, 5)],
    )


def test_age_out_produces_immutable_hourly_rollups(spark, work):
    table = CountTable(spark, work)
    table.load(
        _counts(
            spark,
            {
                ("A", 0): 1,
                ("A", HOUR_MS - 5_000): 2,
                ("A", HOUR_MS): 4,
                ("A", 25 * HOUR_MS): 8,
            },
        )
    )
    table.age_out()
    expected = [(0, 3, "hour"), (HOUR_MS, 4, "window"), (25 * HOUR_MS, 8, "window")]
    assert_rows_equal(table.read().select("window_start", "count", "grain"), expected)

    files_before = read_files(work)
    table.age_out()
    assert read_files(work) == files_before
    table.merge_updates(_create_updates_df(spark, count_record(0, 0, "A", 0, 1)))
    assert_rows_equal(table.read().select("window_start", "count", "grain"), expected)


def test_changes_after_age_out_are_applied_or_recorded_as_rejected(spark, work):
    table = CountTable(spark, work)
    table.load(_counts(spark, {("A", 0): 1, ("ahead", 25 * HOUR_MS): 1}))
    table.age_out()
    for _ in range(2):
        table.merge_updates(
            _create_updates_df(
                spark,
                count_record(0, 0, "A", 5_000, 2),
                count_record(0, 1, "new", 5_000, 3),
            )
        )
        table.correct(_counts(spark, {("A", 0): 4, ("new", 5_000): 1}))
    assert collect_counts(table.read()) == {
        ("A", 0): 1,
        ("ahead", 25 * HOUR_MS): 1,
        ("new", 5_000): 4,
    }
    rejected_df = table.set_aside().select("seller_id", "count", "kind", "reason")
    assert_rows_equal(
        rejected_df,
        [("A", 2, "update", "aged_out"), ("A", 4, "correction", "aged_out")],
    )


def test_correction_does_not_double_count_backfilled_late_clicks(spark, work):
    table = CountTable(spark, work)
    table.backfill(
        _create_archive_df(spark, [Click(0, 0, 0), Click(0, 1, 5_000), Click(0, 2, 1)])
    )
    table.correct(_counts(spark, {("A", 0): 1}))
    assert collect_counts(table.read()) == {("A", 0): 2, ("A", 5_000): 1}
    assert_rows_equal(
        table.set_aside().select("window_start", "reason"), [(0, "backfilled")]
    )


def _create_full_day_counts_df(spark, num_days):
    window_starts_df = spark.range(0, num_days * DAY_MS, 5_000)
    return window_starts_df.selectExpr(
        "'A' AS seller_id",
        "1L AS count",
        "id AS window_start",
        "id + 5000 AS window_end",
    )


def test_each_update_appends_one_row_until_compaction(spark, work):
    table = CountTable(spark, work, compact_every=4, retain_s=0)
    table.load(_create_full_day_counts_df(spark, 1))
    stored_row_counts = []
    for offset in range(3):
        table.merge_updates(
            _create_updates_df(spark, count_record(0, offset, "A", 0, 10 + offset))
        )
        assert table.read().groupBy().sum("count").first()[0] == 17_279 + 10 + offset
        stored_row_counts.append(spark.read.parquet(work).count())
    assert stored_row_counts == [17_281, 17_282, 17_280]


def test_age_out_deletes_own_superseded_files_and_lists_those_of_prior_runs(
    spark, work
):
    for name in ("own", "earlier"):
        table = CountTable(spark, f"{work}/{name}", retain_s=0)
        table.load(_create_full_day_counts_df(spark, 3))
        (
            table if name == "own" else CountTable(spark, f"{work}/{name}", retain_s=0)
        ).age_out()
    live_row_count = table.read().count()
    assert spark.read.parquet(f"{work}/own").count() == live_row_count < 20_000
    superseded_df = spark.read.option("recursiveFileLookup", True).parquet(
        *table.superseded()
    )
    assert (
        spark.read.parquet(f"{work}/earlier").count() - superseded_df.count()
        == live_row_count
    )
    assert not set(superseded_df.inputFiles()) & set(table.read().inputFiles())


def test_split_by_lateness_preserves_duplicates_beyond_per_row_limit(
    spark, work, monkeypatch
):
    monkeypatch.setattr(counting, "_COPIES_PER_ROW", 4)
    clicks_df = clicks_from_archive(
        _create_archive_df(
            spark, [*[Click(0, 0, 5_000)] * 8, *[Click(0, 1, 0)] * 9, Click(0, 2, 0)]
        )
    )
    written_counts_df = (
        split_by_lateness(clicks_df, f"{work}/out")
        .groupBy("record_offset", "is_late")
        .count()
    )
    assert_rows_equal(written_counts_df, [(0, False, 8), (1, True, 9), (2, True, 1)])


def test_archiving_handles_crash_and_offset_rewind_and_retains_unconsumed_records(
    spark, work, monkeypatch
):
    log = (
        GrowingLog(spark, f"{work}/log")
        .add(MIXED_RECORDS)
        .add([Click(0, 7, DAY_MS), Click(0, 9, 0), Click(1, 0, 0)])
    )
    archive = open_click_table(spark, f"{work}/archive")
    quarantine = Quarantine(spark, f"{work}/bad")
    unconsumed_rows = collect_rows(
        log.read().filter("record_offset = 9 OR partition_id = 1")
    )

    def run_archiving(committed_offset):
        commits_df = create_dataframe(
            spark,
            [("r", 0, committed_offset, 0), ("s", 0, 10, 0), ("s", 1, 1, 0)],
            OFFSET_COMMIT_SCHEMA,
        )
        return archive_consumed_records(log, commits_df, archive, quarantine)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quarantine, "add", simulate_crash)
        run_archiving(8)
    assert log.read().count() == 8
    assert_rows_equal(run_archiving(1), [(0, 1, 3, 3, 1, 9), (1, None, 0, 0, 1, 0)])
    assert_rows_equal(log.read(), unconsumed_rows)
    daily_counts_df = (
        spark.read.parquet(f"{work}/archive").groupBy("record_date").count()
    )
    assert_rows_equal(daily_counts_df, [(date(1970, 1, 1), 2), (date(1970, 1, 2), 1)])
    assert [Path(path).name for (path,) in log.spent_files().collect()] == [
        min(log.path.iterdir()).name
    ]

    files_before = read_files(work)
    run_archiving(8)
    assert read_files(work) == files_before


def test_each_click_has_one_receipt_with_its_partition_and_offset(spark, data_dir):
    receipts_df = delivery_receipts(spark, data_dir)
    assert_rows_equal(
        receipts_df.select("record_key", "record_value"),
        collect_rows(publish_clicks(spark, data_dir)),
    )
    rows = receipts_df.orderBy("partition_id", "record_offset").collect()
    assert len({(row.partition_id, row.record_offset) for row in rows}) == len(rows)
    assert all(row.seller_id == row.record_key for row in rows)
    assert len({(row.seller_id, row.partition_id) for row in rows}) == len(
        {row.seller_id for row in rows}
    )
    sends = [(row.partition_id, row.send_no) for row in rows]
    assert sends == sorted(sends) and {send_no for _, send_no in sends} == {1, 2, 3}


def test_failed_send_writes_no_receipts_and_retries_are_idempotent(spark, work):
    log = FolderLog(spark, f"{work}/log")
    receipt_table = BatchTable(spark, f"{work}/receipts", RECEIPT_SCHEMA)
    clicks_df = create_dataframe(spark, [("A", None, 0, None)] * 2, CLICK_SCHEMA)
    with pytest.raises(Exception, match="unreachable"):
        send_with_receipts(
            clicks_df.repartition(1).filter("raise_error('unreachable') IS NULL"),
            log,
            receipt_table,
            1,
        )
    assert receipt_table.read().isEmpty()
    for _ in range(2):
        send_with_receipts(clicks_df, log, receipt_table, 1)
    assert log.read().count() == receipt_table.read().count() == 2


def test_hourly_loads_update_past_hours_idempotently(spark, work):
    first_df = create_dataframe(
        spark,
        [Click(0, 0, 0).archived(1), Click(0, 1, DAY_MS).archived()],
        ARCHIVED_CLICK_SCHEMA,
    )
    second_df = create_dataframe(
        spark, [Click(0, 2, 5).archived(2 * DAY_MS)], ARCHIVED_CLICK_SCHEMA
    )
    for load_id, load_df in [
        ("day-1", first_df),
        ("1", second_df),
        ("none", first_df.limit(0)),
        ("day-1", first_df),
    ]:
        HourlyCounts(spark, work).apply(load_df, load_id)
    table = HourlyCounts(spark, work)
    assert_rows_equal(table.read(), [("A", 0, 2, 2 * DAY_MS), ("A", DAY_MS, 1, DAY_MS)])
    assert table.has_applied("none") and not table.has_applied("day")


def test_named_table_reflects_latest_materialization(spark, work):
    log = GrowingLog(spark, f"{work}/log", COUNT_RECORD_SCHEMA)
    quarantine = Quarantine(spark, f"{work}/aside", COUNT_RECORD_SCHEMA)
    for offset, count in enumerate([7, 2]):
        log.add([count_record(0, offset, "A", 0, count)])
        materialize_counts(log, "latest_counts", f"{work}/counts{offset}", quarantine)
        assert collect_counts(spark.sql("SELECT * FROM latest_counts")) == {
            ("A", 0): count
        }


def test_compaction_keeps_latest_counts_and_is_idempotent(spark, work, awkward_dir):
    source_log = Dataset(spark, awkward_dir).count_log()
    quarantine = Quarantine(spark, f"{work}/aside", COUNT_RECORD_SCHEMA)
    first_pass_df = compact(source_log, f"{work}/once", quarantine, escaped=False)
    assert (
        sum(1 + row.superseded for row in first_pass_df.collect())
        + quarantine.read().count()
        == source_log.read().count()
    )

    compacted_log = FolderLog(spark, f"{work}/once", COUNT_RECORD_SCHEMA)
    before_df, after_df = (
        latest_counts(read_updates(log.read(), escaped=False))
        for log in (source_log, compacted_log)
    )
    assert collect_counts(before_df) == collect_counts(after_df)
    second_pass_df = compact(compacted_log, f"{work}/twice", quarantine, escaped=False)
    assert_rows_equal(
        second_pass_df.drop("superseded"),
        collect_rows(first_pass_df.drop("superseded")),
    )


def test_repair_preserves_updates_as_valid_json(spark, work, awkward_dir):
    source_log = Dataset(spark, awkward_dir).count_log()
    repair(
        source_log,
        f"{work}/repaired",
        Quarantine(spark, f"{work}/aside", COUNT_RECORD_SCHEMA),
    )
    repaired_df = FolderLog(spark, f"{work}/repaired", COUNT_RECORD_SCHEMA).read()
    assert_rows_equal(
        read_updates(repaired_df),
        collect_rows(read_updates(source_log.read(), escaped=False)),
    )


def test_archive_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = drop_copies(Dataset(spark, awkward_dir).click_history()).select(
        *ARCHIVED_CLICK_SCHEMA.names
    )
    assert_rows_equal(
        drop_copies(deduplicated_df),
        [(*row, 0, 0) for row in collect_rows(deduplicated_df)],
    )

"""Query tests on small synthetic inputs with hand-computed results, covering ties, nulls and range boundaries."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clicktally import schemas
from clicktally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from clicktally.queries import count_log, counts, lateness, log_health, series, traffic
from tests.support.compare import assert_rows_equal
from tests.support.rows import Click, to_arrow_table, count_record, record

TABLE_SCHEMAS = {
    "click_records": schemas.CLICK_RECORD_SCHEMA,
    "click_history": schemas.ARCHIVED_CLICK_SCHEMA,
    "count_records": schemas.COUNT_RECORD_SCHEMA,
    "stored_counts": schemas.STORED_COUNT_SCHEMA,
    "count_lookups": schemas.COUNT_LOOKUP_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
}
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def check(spark, work):
    def assert_query_result(query, expected, **tables):
        for name, rows in tables.items():
            to_row = Click.record if name == "click_records" else Click.archived
            rows = [to_row(row) if isinstance(row, Click) else row for row in rows]
            pq.write_table(
                to_arrow_table(rows, TABLE_SCHEMAS[name]), f"{work}/{name}.parquet"
            )
        assert_rows_equal(query(spark, work), expected)

    return assert_query_result


def stored(*rows):
    return [(seller, start, start + 5_000, count) for seller, start, count in rows]


def test_seller_totals_include_late_and_duplicate_clicks(check):
    clicks = [
        Click(0, 0, 5_000),
        *[Click(0, 1, 4_999)] * 2,
        Click(1, 0, -1),
        Click(1, 1, 7, ""),
        Click(1, 2, 8, None),
    ]
    check(
        traffic.group_by_seller,
        [("A", 4, 2, -1, 5_000, 3), ("", 1, 1, 7, 7, 1)],
        click_history=clicks,
    )


def test_changelog_aggregates_by_arrival_second_and_excludes_late_clicks(check):
    arrivals = {
        Click(0, 0, 0): 0,
        Click(1, 0, 1): 999,
        Click(0, 1, 2): 1_000,
        Click(0, 2, 5_000): 5_000,
    }
    history = [click.archived(ms) for click, ms in arrivals.items()] + [
        Click(0, 3, 4_999).archived(7_000)
    ]
    expected = [
        ("A", 2, 0, 5_000, 1_000),
        ("A", 3, 0, 5_000, 2_000),
        ("A", 1, 5_000, 10_000, 6_000),
    ]
    check(counts.count_changelog, expected, click_history=history)


def test_null_ads_form_one_group_and_shared_ads_are_counted_per_seller(check):
    seller_ad_pairs = [
        ("A", None),
        ("A", None),
        ("A", ""),
        ("A", "x"),
        ("B", "x"),
        (None, "x"),
    ]
    clicks = [
        Click(0, offset, 0, *seller_ad)
        for offset, seller_ad in enumerate(seller_ad_pairs)
    ]
    expected = [
        (*key, 0, 5_000)
        for key in [("A", None, 2), ("A", "", 1), ("A", "x", 1), ("B", "x", 1)]
    ]
    check(counts.ad_window_counts, expected, click_records=clicks)


def test_top_sellers_break_ties_by_code_point_and_include_unranked_in_share_total(
    check,
):
    clicks = [Click(0, offset, 0, seller) for offset, seller in enumerate("zzaBC")]
    expected = [(0, 1, "z", 2, 0.4), (0, 2, "B", 1, 0.2), (0, 3, "C", 1, 0.2)]
    check(counts.top_sellers_per_window, expected, click_records=clicks)


def test_seller_stream_time_orders_by_arrival_then_partition_and_ignores_other_sellers(
    check,
):
    arrivals = {
        Click(0, 0, 99_000, "B"): 0,
        Click(0, 1, 0): 5,
        Click(1, 0, 5_000): 5,
        Click(2, 0, 1): 5,
    }
    expected = [("B", 1, 95_000, 100_000), ("A", 1, 0, 5_000), ("A", 1, 5_000, 10_000)]
    check(
        counts.seller_clock_counts,
        expected,
        click_history=[click.archived(ms) for click, ms in arrivals.items()],
    )


def test_click_exactly_at_grace_period_end_is_late(check):
    clicks = [Click(0, 0, 10_000), *[Click(0, 1, 0)] * 2, Click(0, 2, 9_999)]
    no_loss_rows = [
        (grace, 0, 0, 0.0) for grace in (10_000, 30_000, 60_000, 300_000, 3_600_000)
    ]
    expected = [(0, 3, 2, 0.75), (1_000, 2, 1, 0.5), (5_000, 2, 1, 0.5), *no_loss_rows]
    check(lateness.grace_period_sweep, expected, click_history=clicks)


def test_late_loss_is_attributed_to_other_sellers_only_if_seller_has_not_passed_window(
    check,
):
    clicks = [
        Click(0, 0, 5_000, "B"),
        Click(0, 1, 0),
        Click(0, 2, 5_000),
        Click(0, 3, 1),
    ]
    check(
        lateness.late_loss_by_seller,
        [("A", 3, 2, 2 / 3, 1, 1), ("B", 1, 0, 0.0, 0, 0)],
        click_history=clicks,
    )


def test_stream_time_jump_is_attributed_to_first_of_tied_future_clicks(check):
    future_clicks = [Click(0, 0, 60_000, "first").archived(10)] * 2 + [
        Click(0, 1, 60_000, "second").archived(10)
    ]
    other_clicks = [
        Click(0, 2, 0),
        Click(0, 3, 0),
        Click(0, 4, 0, "B"),
        Click(1, 0, 60_000),
        Click(1, 1, 0),
    ]
    check(
        lateness.clock_jump_culprits,
        [(0, 0, "first", 59_990, 3, 2)],
        click_history=future_clicks + other_clicks,
    )


def test_every_record_is_accounted_for_once(check):
    records = [
        Click(0, 0, 5_000, ""),
        Click(0, 1, 0),
        Click(0, 2, 0, None),
        Click(0, 3, -1),
        record(1, 0, 0, None),
    ]
    check(
        lateness.record_accounting,
        [(0, 4, 1, 1, 1, 1), (1, 1, 1, 0, 0, 0)],
        click_records=records,
    )


def test_assigns_window_to_zero_but_not_negative_payload_time(check):
    history = [
        (0, offset, 5_000, 0, None, "A", None, ms, None)
        for offset, ms in enumerate([9_999, 0, -1])
    ]
    check(
        lateness.compare_time_sources,
        [("A", 0, 0, 1), ("A", 5_000, 3, 1)],
        click_history=history,
    )


def test_reconciliation_covers_overlapping_period_with_inclusive_bounds(check):
    stored_rows = stored(
        ("A", 0, 1), ("A", 5_000, 9), ("B", 5_000, 1), ("A", 10_000, 4)
    )
    updates = [
        ("A", 5_000, 9),
        ("A", 5_000, 2),
        ("A", 10_000, 4),
        ("C", 10_000, 1),
        ("A", 15_000, 1),
    ]
    records = [
        count_record(0, offset, *update) for offset, update in enumerate(updates)
    ]
    expected = [
        ("A", 5_000, 9, 2, "different"),
        ("B", 5_000, 1, None, "not_logged"),
        ("C", 10_000, None, 1, "not_stored"),
    ]
    check(
        count_log.reconcile_stored_counts,
        expected,
        stored_counts=stored_rows,
        count_records=records,
    )


def test_rollup_sums_only_latest_updates(check):
    updates = [("A", 0, 9), ("A", 0, 2), ("A", MINUTE_MS - 5_000, 3), ("A", HOUR_MS, 1)]
    expected = [
        (grain, "A", *row)
        for grain in ("minute", "hour")
        for row in [(0, 5, 2, 3), (HOUR_MS, 1, 1, 1)]
    ]
    records = [
        count_record(0, offset, *update) for offset, update in enumerate(updates)
    ]
    check(
        count_log.rollup_counts,
        [*expected, ("day", "A", 0, 6, 3, 3)],
        count_records=records,
    )


def test_as_of_lookup_includes_update_at_same_timestamp(check):
    records = [
        count_record(0, 0, "A", 0, 7, ms=100),
        count_record(0, 1, "A", 0, 2, ms=200),
    ]
    lookups = [
        (1, "A", None, 4_999, 99),
        (2, "A", None, 0, 100),
        (3, None, 0, 0, 300),
        (4, "A", 0, None, 300),
    ]
    expected = [(1, 0, 0, 2), (2, 0, 7, 2), (3, 0, 0, 0), (4, None, 0, 0)]
    check(
        count_log.lookup_count_as_of,
        expected,
        count_records=records,
        count_lookups=lookups,
    )


def test_range_lookup_bounds_are_inclusive_and_not_rounded(check):
    ranges = [
        ("A", 0, 5_000),
        ("A", 1, 4_999),
        ("A", None, 0),
        ("A", 1, None),
        ("A", 5_000, 0),
        (None, 0, 0),
    ]
    lookups = [(lookup_id, *bounds, 0) for lookup_id, bounds in enumerate(ranges)]
    unmatched = [(lookup_id, 0, 0, None, None) for lookup_id in (1, 4, 5)]
    expected = [(0, 2, 5, 5_000, 3), (2, 1, 2, 0, 2), (3, 1, 3, 5_000, 3), *unmatched]
    stored_rows = stored(("A", 0, 2), ("A", 5_000, 3), ("a", 0, 9))
    check(
        series.lookup_window_ranges,
        expected,
        stored_counts=stored_rows,
        count_lookups=lookups,
    )


def test_only_active_minutes_are_zero_filled(check):
    zero_filled_rows = [
        ("A", start, 0, True) for start in range(MINUTE_MS, 115_000, 5_000)
    ]
    check(
        series.zero_filled_series,
        [*zero_filled_rows, ("A", 115_000, 4, False)],
        stored_counts=stored(("A", 115_000, 4)),
    )


def test_previous_day_running_total_includes_same_time_of_day(check):
    stored_rows = stored(
        ("A", 0, 1), ("A", 5_000, 2), ("A", DAY_MS - 5_000, 4), ("A", DAY_MS + 5_000, 8)
    )
    expected = [
        (0, 1, 1, 0),
        (5_000, 2, 3, 0),
        (DAY_MS - 5_000, 4, 7, 0),
        (DAY_MS + 5_000, 8, 8, 3),
    ]
    check(
        series.running_daily_totals,
        [("A", *row) for row in expected],
        stored_counts=stored_rows,
    )


def test_percentiles_use_nearest_rank_and_peak_ties_use_earliest_window(check):
    stored_rows = stored(
        ("A", 0, 2), ("A", 5_000, 7), ("A", 10_000, 1), ("A", 15_000, 7), ("B", 0, 3)
    )
    check(
        series.seller_peak_windows,
        [("A", 4, 2, 7, 7, 5_000), ("B", 1, 3, 3, 3, 0)],
        stored_counts=stored_rows,
    )


def test_spike_must_exceed_ten_times_trailing_five_minute_mean(check):
    stored_rows = stored(
        ("A", 0, 60), ("A", 300_000, 10), ("A", 305_000, 10), ("B", 0, 9)
    )
    check(
        series.click_spikes,
        [("A", 0, 60, 0), ("A", 305_000, 10, 10)],
        stored_counts=stored_rows,
    )


def test_top_key_breaks_ties_by_code_point_and_excludes_nulls(check):
    records = [
        record(0, offset, 0, None, key)
        for offset, key in enumerate(["a", "B", "", None, None])
    ]
    expected = [(0, 5, 5 / 3, 2, 3, "", 1), (1, 1, 1 / 3, 1, 0, None, 0)]
    check(
        log_health.partition_skew_report,
        expected,
        click_records=[*records, record(1, 0, 0, None)],
    )


def test_consumer_lag_reflects_rewinds_and_ignores_offset_gaps_and_negative_timestamps(
    check,
):
    records = [Click(0, 0, 5), Click(0, 10, 100), Click(0, 20, -1), Click(0, 30, 400)]
    commits = [("r", 0, 31, 1), ("r", 0, 10, 2), ("r", 0, None, 2), ("s", 1, 4, 1)]
    expected = [("r", 0, 10, 3, 300), ("s", 0, None, 4, 395), ("s", 1, 4, 0, None)]
    check(
        log_health.consumer_lag, expected, click_records=records, offset_commits=commits
    )


def test_daily_top_ads_break_ties_by_code_point(check):
    clicks = [
        Click(0, offset, DAY_MS - 1, "A", ad)
        for offset, ad in enumerate(["z", "z", "a", "B", "", None])
    ]
    expected = [
        ("A", FIRST_DAY, *row)
        for row in [(1, "z", 2, 0.4), (2, "", 1, 0.2), (3, "B", 1, 0.2)]
    ]
    expected.append(("A", SECOND_DAY, 1, "ad", 1, 1.0))
    check(
        traffic.top_ads_per_seller,
        expected,
        click_history=[*clicks, Click(0, 9, DAY_MS)],
    )


def test_page_counts_strip_query_string_and_fragment(check):
    pages = {
        "/a?x#y": ("A", "x"),
        "/a#y?x": (None, None),
        "/a/": ("A", None),
        "?x": (None, ""),
        None: ("A", "x"),
    }
    history = [
        Click(0, offset, 0, *seller_ad).archived(page=page)
        for offset, (page, seller_ad) in enumerate(pages.items())
    ]
    expected = [
        ("/a", FIRST_DAY, 2, 1, 1),
        ("/a/", FIRST_DAY, 1, 1, 0),
        ("", FIRST_DAY, 1, 0, 1),
    ]
    check(traffic.page_click_counts, expected, click_history=history)

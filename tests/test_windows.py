"""Tests for batch windowing and late-data handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktally.operators.clicks import (
    clicks_from_archive,
    deduplicate_by_offset,
    rekey,
)
from clicktally.operators.lateness import (
    mark_late_by_stream_time,
    count_on_time,
    mark_late,
    with_stream_time,
)
from clicktally.operators.windows import (
    WindowConfig,
    sessionize_clicks,
    count_by_sliding_window,
    count_table_by_window,
    count_by_window,
)
from clicktally.schemas import ARCHIVED_CLICK_SCHEMA
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_counts
from tests.support.rows import Click, create_dataframe
from tests.support.traffic import generate_out_of_order_clicks

CLICKS = generate_out_of_order_clicks()
CLICKS_WITH_SELLER = [click for click in CLICKS if click.seller is not None]


def _create_clicks_df(spark, clicks):
    return clicks_from_archive(
        create_dataframe(
            spark, [click.archived() for click in clicks], ARCHIVED_CLICK_SCHEMA
        )
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    event_times = [0, 4_999, 4_999, 5_000, 20_000]
    clicks_df = _create_clicks_df(
        spark, [Click(0, offset, ms) for offset, ms in enumerate(event_times)]
    )
    assert collect_counts(count_on_time(clicks_df)) == {
        ("A", 0): 3,
        ("A", 5_000): 1,
        ("A", 20_000): 1,
    }


@pytest.mark.parametrize("partition_of_b, counts_of_b", [(0, {}), (1, {("B", 0): 1})])
def test_sellers_share_stream_time_only_within_partition(
    spark, partition_of_b, counts_of_b
):
    event_times = [1_000, 6_000, 2_000, 3_000, 5_500, 4_000]
    clicks = [Click(0, offset, ms) for offset, ms in enumerate(event_times)]
    clicks += [Click(partition_of_b, 6, 4_500, "B"), Click(0, 7, 7_000)]
    assert collect_counts(count_on_time(_create_clicks_df(spark, clicks))) == {
        ("A", 0): 1,
        ("A", 5_000): 3,
        **counts_of_b,
    }


@pytest.mark.parametrize(
    "windows",
    [WindowConfig(), WindowConfig(grace_ms=1), WindowConfig(7_000, 3_000, 1_500)],
)
def test_lateness_by_closing_offset_matches_lateness_by_stream_time(spark, windows):
    clicks_df = _create_clicks_df(spark, CLICKS)
    lateness_cols = [
        "partition_id",
        "record_offset",
        "window_start",
        "is_late",
        "past_end",
    ]
    stream_time_df = with_stream_time(clicks_df)
    assert_rows_equal(
        stream_time_df.select("record_offset", "stream_time_ms"),
        [(c.offset, t) for c, t in by_hand.with_clock(CLICKS)],
    )
    expected_df = mark_late_by_stream_time(stream_time_df, windows).withColumn(
        "past_end", F.col("stream_time_ms") >= F.col("window_end")
    )
    assert_rows_equal(
        mark_late(clicks_df, windows).select(*lateness_cols),
        expected_df.select(*lateness_cols).collect(),
    )


@pytest.mark.parametrize(
    "size, step, grace",
    [(5_000, 5_000, 7_001), (30_000, 5_000, 0), (7_000, 3_000, 1_000)],
)
def test_counts_with_grace_periods_and_hopping_windows(spark, size, step, grace):
    counts_df = count_on_time(
        _create_clicks_df(spark, CLICKS), WindowConfig(size, step, grace)
    ).filter("window_start >= 0")
    assert collect_counts(counts_df) == by_hand.window_counts(CLICKS, size, step, grace)


def test_duplicate_offsets_share_lateness_and_are_all_counted(spark):
    clicks = CLICKS + CLICKS[::3] * 2
    assert collect_counts(
        count_on_time(deduplicate_by_offset(_create_clicks_df(spark, clicks)))
    ) == by_hand.window_counts(clicks)


def test_hopping_windows_with_size_not_divisible_by_advance(spark):
    window_starts = range(-6_000, 1_000_000, 3_000)
    expected = Counter(
        (c.seller, start)
        for c in CLICKS_WITH_SELLER
        for start in window_starts
        if start <= c.ms < start + 7_000
    )
    assert (
        collect_counts(
            count_by_window(
                _create_clicks_df(spark, CLICKS), WindowConfig(7_000, 3_000)
            )
        )
        == expected
    )


def test_sliding_windows_span_time_buckets(spark):
    expected = {
        (seller, ms - 1_000): sum(
            click.seller == seller and ms - 1_000 <= click.ms <= ms for click in CLICKS
        )
        for _, _, ms, seller, _ in CLICKS_WITH_SELLER
    }
    assert (
        collect_counts(
            count_by_sliding_window(_create_clicks_df(spark, CLICKS), size_ms=1_000)
        )
        == expected
    )


def test_new_clicks_extend_and_merge_existing_sessions(spark):
    existing_sessions_df = sessionize_clicks(
        _create_clicks_df(spark, CLICKS[::2]), 2_000
    )
    assert_rows_equal(
        sessionize_clicks(
            _create_clicks_df(spark, CLICKS[1::2]), 2_000, existing_sessions_df
        ),
        by_hand.sessions(CLICKS_WITH_SELLER, 2_000),
    )


@pytest.mark.parametrize("kind", ["long", "timestamp"])
def test_count_table_by_window_supports_custom_key_and_time_columns(spark, kind):
    df = create_dataframe(
        spark,
        [("a", 0), ("a", 59), ("a", 60), ("a", -1), ("a", None), (None, 1)],
        f"key string, at {kind}",
    )
    assert_rows_equal(
        count_table_by_window(df, "key", "at", WindowConfig(60)),
        [("a", 2, 0, 60), ("a", 1, 60, 120)],
    )


def test_rekey_accepts_column_expression(spark):
    clicks_df = create_dataframe(
        spark,
        [Click(0, 0, 0, "A", "a").archived(), Click(0, 1, 0, "A", None).archived()],
        ARCHIVED_CLICK_SCHEMA,
    )
    assert_rows_equal(
        rekey(clicks_df, F.upper("ad_id")).select("new_key", "key_state"),
        [("A", "same")],
    )


@pytest.mark.parametrize(
    "settings",
    [{"size_ms": 0}, {"advance_ms": 0}, {"advance_ms": 5_001}, {"grace_ms": -1}],
)
def test_rejects_invalid_window_config(settings):
    with pytest.raises(ValueError):
        WindowConfig(**settings)

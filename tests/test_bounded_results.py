"""Test approximate and timing-dependent queries against bounds derived from exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from clicktally.operators.traffic import (
    estimate_active_sellers,
    estimate_distinct_pages,
    hourly_seller_sketches,
)
from clicktally.queries import recovery, stream_counts, traffic
from clicktally.queries.sql_views import (
    ARCHIVED_CLICKS_CTE,
    LOGGED_CLICKS_CTE,
    utc_date_sql,
)
from clicktally.streaming.aggregates import HeavyHitterAds
from clicktally.streaming.running import AVAILABLE_NOW
from tests.support.compare import collect_counts, collect_rows, run_sql
from tests.support.rows import Click, GrowingLog


def _get_exact_results(data_dir, sql, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in run_sql(data_dir, sql)[1]
    }


def _assert_close_estimates(actual_df, exact_counts):
    estimates = {row[:2]: row[2:] for row in collect_rows(actual_df)}
    assert estimates.keys() == exact_counts.keys()
    for key, (count, distinct_count) in exact_counts.items():
        assert estimates[key] == (
            count,
            pytest.approx(distinct_count, rel=0.05, abs=2 if distinct_count else 0),
        )


def _assert_heavy_hitters(actual_df, exact_counts, share):
    estimates = {row[:2]: row[2] for row in collect_rows(actual_df)}
    total_clicks = sum(exact_counts.values())
    assert {
        ad for ad, count in exact_counts.items() if count >= share * total_clicks
    } <= estimates.keys()
    for ad, estimate in estimates.items():
        assert exact_counts[ad] >= share / 2 * total_clicks
        assert abs(estimate - exact_counts[ad]) <= share / 4 * total_clicks


def test_approx_distinct_pages_within_tolerance(spark, data_dir):
    sql = f"""WITH {ARCHIVED_CLICKS_CTE}
    SELECT seller_id, {utc_date_sql("record_ms")}, count(*), count(DISTINCT page_url) FROM clicks GROUP BY ALL"""
    _assert_close_estimates(
        traffic.approx_distinct_pages(spark, data_dir),
        _get_exact_results(data_dir, sql, 2),
    )


def test_approx_active_sellers_within_tolerance(spark, data_dir):
    sql = f"""WITH {ARCHIVED_CLICKS_CTE}
    SELECT grain, epoch_ms(date_trunc(grain, make_timestamp(record_ms * 1000))), count(*), count(DISTINCT seller_id)
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM clicks) GROUP BY ALL"""
    _assert_close_estimates(
        traffic.approx_active_sellers(spark, data_dir),
        _get_exact_results(data_dir, sql, 2),
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    value_col = (F.col("id") % 200_000).cast("string")
    clicks_df = spark.range(600_000).withColumns(
        {"event_ms": F.col("id") * 10, "copies": F.lit(1)}
    )
    pages_df = estimate_distinct_pages(
        clicks_df.withColumns({"seller_id": F.lit("A"), "page_url": value_col})
    )
    assert pages_df.first().approx_pages == pytest.approx(200_000, rel=0.03)

    sketches_df = hourly_seller_sketches(clicks_df.withColumn("seller_id", value_col))
    assert max(len(row.sellers) for row in sketches_df.collect()) < 17_000
    daily_row = estimate_active_sellers(sketches_df).filter("grain = 'day'").first()
    assert daily_row.approx_sellers == pytest.approx(200_000, rel=0.03)


def test_approx_delay_quantiles_within_rank_error(spark, data_dir):
    sql = f"""SELECT {utc_date_sql("epoch_ms(arrival_ts)")}, list_sort(list(epoch_ms(arrival_ts) - epoch_ms(record_ts)))
    FROM click_history GROUP BY ALL"""
    delays_by_date = dict(run_sql(data_dir, sql)[1])
    rows = traffic.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row.arrival_date for row in rows) == sorted(delays_by_date)
    for arrival_date, record_count, *estimates, max_delay in rows:
        delays = delays_by_date[arrival_date]
        assert (record_count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert bisect_right(delays, estimate) >= (quantile - 0.002) * record_count
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * record_count


def test_heavy_hitter_ads_within_error_bounds(spark, data_dir):
    sql = f"WITH {LOGGED_CLICKS_CTE} SELECT seller_id, ad_id FROM clicks WHERE ad_id IS NOT NULL"
    exact_counts = Counter(run_sql(data_dir, sql)[1])
    _assert_heavy_hitters(
        stream_counts.stream_approx_heavy_ads(spark, data_dir),
        exact_counts,
        share=0.002,
    )


def test_heavy_hitter_ads_when_cardinality_exceeds_sketch_capacity(spark, work):
    random = Random(2)
    log = GrowingLog(spark, f"{work}/log")
    exact_counts = Counter()
    for partition in range(3):
        ads = ["steady"] * 200 + [f"burst{partition}"] * 560 + ["minor"] * 80
        ads += [f"rare{partition}-{index}" for index in range(8_000)]
        random.shuffle(ads)
        exact_counts.update(("A", ad) for ad in ads)
        log.add(Click(partition, offset, 0, ad=ad) for offset, ad in enumerate(ads))
        heavy_hitters = HeavyHitterAds(spark, f"{work}/state", share=0.02)
        query = heavy_hitters.start(log, AVAILABLE_NOW)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
        _assert_heavy_hitters(heavy_hitters.read(), exact_counts, share=0.02)


def test_watermark_retains_all_clicks_within_allowed_lateness(spark, data_dir):
    sql = f"""WITH {ARCHIVED_CLICKS_CTE}
    SELECT seller_id, window_start, count(*) FILTER (window_end + 60000 > newest_ms), count(*)
    FROM (SELECT *, max(record_ms) OVER (ORDER BY arrival_ms) AS newest_ms FROM clicks) GROUP BY ALL"""
    bounds = _get_exact_results(data_dir, sql, 2)
    counts = collect_counts(stream_counts.stream_watermark_counts(spark, data_dir))
    assert counts.keys() <= bounds.keys()
    assert all(
        min_count <= counts.get(key, 0) <= max_count
        for key, (min_count, max_count) in bounds.items()
    )


def test_crash_recovery_output_matches_batch_counts_without_duplicates(spark, data_dir):
    audit_df = recovery.exactly_once_count_output(spark, data_dir)
    expected = {
        (seller, start): count
        for seller, count, start, _ in run_sql(data_dir, recovery.RESUME_COUNTS_SQL)[1]
    }
    assert collect_counts(audit_df) == expected
    assert audit_df.filter(
        "repeated_updates > 0 OR updates NOT BETWEEN 1 AND count"
    ).isEmpty()


def test_live_run_counts_all_outbox_clicks(spark, data_dir):
    sql = "SELECT seller_id, count(*) FROM click_outbox WHERE seller_id IS NOT NULL GROUP BY ALL"
    totals_df = (
        stream_counts.live_topic_counts(spark, data_dir)
        .groupBy("seller_id")
        .sum("count")
    )
    assert dict(collect_rows(totals_df)) == dict(run_sql(data_dir, sql)[1])
    assert spark.streams.active == []

"""Tests for forecasting, clustering and anomaly scoring. The traffic spikes are synthetic."""

from datetime import date
from random import Random

import numpy as np
import pytest

from clicktally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from clicktally.models.anomalies import score_windows
from clicktally.models.forecast import forecast_day, forecast_errors
from clicktally.models.rhythms import cluster_hourly_profiles
from clicktally.operators.clicks import clicks_from_archive
from clicktally.queries import traffic
from clicktally.queries.sql_views import ARCHIVED_CLICKS_CTE
from clicktally.schemas import ARCHIVED_CLICK_SCHEMA
from clicktally.sources.dataset import Dataset
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)
from tests.support.rows import Click, create_dataframe

DAY = date(2025, 2, 14)
CUTOFF = midnight_ms(DAY)


def _create_clicks_df(spark, rows):
    return clicks_from_archive(create_dataframe(spark, rows, ARCHIVED_CLICK_SCHEMA))


@pytest.mark.parametrize(
    "scale, limit", [("sf0.001", 1.05), ("sf0.01", 1.05), ("sf0.1", 0.95)]
)
def test_forecast_holdout_error_is_bounded_relative_to_baseline(
    spark, data_root, scale, limit
):
    errors = forecast_errors(
        traffic.forecast_seller_clicks(spark, f"{data_root}/{scale}")
    ).first()
    assert errors.model_error <= limit * errors.baseline_error


def test_forecast_baseline_and_actuals_match_sql(spark, data_dir):
    sql = f"""WITH {ARCHIVED_CLICKS_CTE},
    hours AS (
        SELECT seller_id, {CUTOFF} + 3600000 * unnest(range(24)) AS hour_start,
               count(*) / (SELECT ({CUTOFF} / 86400000 - floor(min(record_ms) / 86400000)) * 24 FROM clicks) AS baseline
        FROM clicks WHERE record_ms < {CUTOFF} GROUP BY seller_id
    )
    SELECT h.*, count(record_ms) AS actual FROM hours h
    LEFT JOIN clicks c ON c.seller_id = h.seller_id AND record_ms // 3600000 * 3600000 = hour_start GROUP BY ALL"""
    forecast_df = traffic.forecast_seller_clicks(spark, data_dir)
    assert_matches_sql(forecast_df.drop("predicted"), data_dir, sql)
    assert all(0 <= row.predicted < np.inf for row in forecast_df.collect())


def test_forecast_learns_daily_seasonality_and_is_robust_to_single_spike(spark):
    evening_timestamps = [
        CUTOFF - days * DAY_MS + hour * HOUR_MS
        for days in range(11)
        for hour in (19, 20, 21)
    ]
    timestamps = evening_timestamps * 10 + [CUTOFF - 20 * HOUR_MS] * 20_000
    forecast_df = forecast_day(
        _create_clicks_df(spark, [Click(0, 0, ms).archived() for ms in timestamps]), DAY
    )
    predicted = [row.predicted for row in forecast_df.orderBy("hour_start").collect()]
    assert predicted[20] > 2 * predicted[12]
    assert sum(predicted) < 3 * 30


def test_future_clicks_do_not_leak_into_forecast(spark, data_root):
    clicks_df = clicks_from_archive(
        Dataset(spark, f"{data_root}/sf0.001").click_history()
    )
    expected_df = forecast_day(clicks_df.filter(f"event_ms < {CUTOFF}"), DAY).drop(
        "actual"
    )
    assert_rows_equal(
        forecast_day(clicks_df, DAY).drop("actual"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_hourly_profile_clusters_are_compact_and_converged(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    sql = f"""WITH {ARCHIVED_CLICKS_CTE}
    SELECT seller_id, list(record_ms // 3600000 % 24) FROM clicks GROUP BY ALL HAVING count(*) >= 20"""
    hourly_counts = {
        seller: np.bincount(click_hours, minlength=24)
        for seller, click_hours in run_sql(data_dir, sql)[1]
    }
    result = traffic.cluster_seller_rhythms(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (seller, counts.sum(), counts.argmax())
        for seller, counts in hourly_counts.items()
    )

    profiles = np.array([hourly_counts[row.seller_id] / row["count"] for row in result])
    labels = np.array([row.cluster for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.92 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


@pytest.mark.parametrize("peaks", [[], [3], [3] * 40 + [9, 15, 21]])
def test_few_distinct_profiles_produce_one_cluster_each(spark, peaks):
    rows = [
        Click(0, 0, peak_hour * HOUR_MS, f"seller{index}").archived()
        for index, peak_hour in enumerate(peaks)
    ]
    result = cluster_hourly_profiles(
        _create_clicks_df(spark, rows), min_clicks=1
    ).collect()
    assert len(result) == len(peaks)
    assert len({row.cluster for row in result}) == len(set(peaks))
    assert len({(row.peak_hour, row.cluster) for row in result}) == len(set(peaks))


def test_flags_spikes_and_delayed_replays_against_per_seller_baseline(spark):
    rng, rows = Random(4), []

    def add_clicks(seller, minute, num_clicks, cardinality=50, delay_ms=100):
        for _ in range(num_clicks):
            click = Click(
                0, len(rows), minute * MINUTE_MS + rng.randrange(MINUTE_MS), seller
            )
            click = click._replace(ad=str(rng.randrange(cardinality)))
            rows.append(
                click.archived(
                    click.ms + rng.randrange(delay_ms), f"/{rng.randrange(cardinality)}"
                )
            )

    for minute in range(300):
        add_clicks("small", minute, rng.randint(1, 3))
        add_clicks("large", minute, rng.randint(40, 60))
    add_clicks("small", 300, 50, cardinality=1)
    add_clicks("large", 301, 50, delay_ms=DAY_MS)
    add_clicks("small", 302, 1, delay_ms=DAY_MS)
    flagged = (
        score_windows(_create_clicks_df(spark, rows)).filter("suspicious").collect()
    )
    signals = {
        (row.seller_id, row.window_start // MINUTE_MS): row.main_signal
        for row in flagged
    }
    assert signals.keys() == {("small", 300), ("large", 301)}
    assert (
        signals["small", 300] in ("ads", "pages") and signals["large", 301] == "delay"
    )


def test_every_window_has_finite_score(spark, data_dir):
    scores = traffic.score_click_anomalies(spark, data_dir).collect()
    _, [(total_clicks,)] = run_sql(
        data_dir, "SELECT count(seller_id) FROM click_history"
    )
    assert sum(row["count"] for row in scores) == total_clicks
    assert all(0 <= row.score < np.inf for row in scores)
    assert np.mean([row.suspicious for row in scores]) < 0.05

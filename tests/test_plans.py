"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from clicktally.actions import cached
from clicktally.operators.clicks import (
    clicks_from_archive,
    decode_events,
    clicks_from_events,
)
from clicktally.operators.lateness import count_on_time, compute_clock_progress
from clicktally.plans.count_table import CountTable
from clicktally.queries import traffic
from clicktally.queries.catalog import all_queries
from clicktally.sources.dataset import Dataset
from clicktally.sources.tables import DailyTable
from tests.support.compare import get_query_plan


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a query with auto-broadcast disabled and returns its write and result plans."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(name):
        result_df = all_queries()[name].run(spark, awkward_dir)
        return [*plans, get_query_plan(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield collect_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name, table",
    [
        ("drop_late_clicks", "click_history"),
        ("grace_period_sweep", "click_history"),
        ("clock_jump_culprits", "click_history"),
        ("lookup_window_ranges", "stored_counts"),
        ("lookup_count_as_of", "count_records"),
        ("top_sellers_per_window", "click_records"),
    ],
)
def test_large_input_is_scanned_once_across_all_steps(plans_of, name, table):
    scan_counts = Counter(
        re.findall(r"Location: .*/(\w+)\.parquet", "".join(plans_of(name)))
    )
    assert scan_counts[table] == 1


@pytest.mark.parametrize("name", ["consumer_lag", "halt_on_bad_record"])
def test_log_join_on_partition_avoids_sort_merge_join(plans_of, name):
    join_plans = [
        plan
        for plan in plans_of(name)
        if "click_records.parquet" in plan and "Join" in plan
    ]
    assert join_plans and not any("SortMergeJoin" in plan for plan in join_plans)


def test_takeover_pushes_down_committed_offset_filter(plans_of):
    scan_plans = [
        plan
        for plan in plans_of("take_over_from_commits")
        if "click_records.parquet" in plan
    ]
    assert scan_plans and all(
        "GreaterThanOrEqual(record_offset" in plan for plan in scan_plans
    )


def test_filters_on_decoded_fields_do_not_reparse_json(data):
    clicks_df = clicks_from_events(
        decode_events(data.click_log().read(), ("seller_id", "ad_id"))
    ).filter("ad_id <> ''")
    plan = get_query_plan(clicks_df)
    assert plan.count("from_json(StructField") == 1
    assert "record_key" not in plan


def test_count_on_time_prunes_unused_columns(data):
    plan = get_query_plan(count_on_time(clicks_from_archive(data.click_history())))
    assert {
        tuple(re.findall(r"(\w+):", fields))
        for fields in re.findall("ReadSchema: struct<(.*)>", plan)
    } == {("partition_id", "record_offset", "record_ts", "seller_id")}
    assert all(
        "IsNotNull(seller_id)" in filters
        for filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_clock_progress_row_count_does_not_grow_with_click_volume(spark):
    clicks_df = spark.range(1_000_000).selectExpr(
        "0 AS partition_id", "id AS record_offset", "id % 60000 AS event_ms"
    )
    assert compute_clock_progress(clicks_df).count() == 12


def test_ranking_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(traffic.top_ads_per_seller(spark, awkward_dir)),
    )


def test_backfill_pushes_down_date_range_filter(spark, data, work, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DailyTable,
        "replace_days",
        lambda self, df, **_: plans.append(get_query_plan(df)),
    )
    CountTable(spark, work).backfill(
        data.click_history(), date(2025, 2, 12), date(2025, 2, 12)
    )
    (filters,) = re.findall("PushedFilters: (.*)", plans[0])
    assert "GreaterThanOrEqual(record_ts" in filters and "LessThan(record_ts" in filters


def test_cached_preserves_session_config_and_unpersists_on_exit(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(3)) as df:
        assert df.is_cached and spark.conf.getAll == original_conf
    assert not df.is_cached

"""Test operators that split each key's rows into blocks against naive reference implementations."""

from itertools import pairwise
from random import Random

import pytest

from clicktally.operators.blocked import (
    as_of_join,
    max_fold,
    min_fold,
    with_running_aggregates,
    sum_fold,
)
from clicktally.operators.changelog import compute_deltas
from clicktally.operators.competitors import connected_components
from clicktally.operators.offsets import find_gaps
from clicktally.operators.series import smooth_exponentially
from clicktally.schemas import POSITION_SCHEMA, WINDOW_COUNT_SCHEMA, build_schema
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_dataframe

RANDOM = Random(3)
FACTS = [
    (RANDOM.choice("ab"), RANDOM.randrange(-40, 40), RANDOM.randrange(100))
    for _ in range(150)
]


def _get_values_up_to(key, max_position):
    return [
        value
        for fact_key, position, value in FACTS
        if fact_key == key and position <= max_position
    ]


@pytest.mark.parametrize("block", [1, 6, 1_000])
def test_running_aggregates_include_ties(spark, block):
    facts_df = create_dataframe(spark, FACTS, "key string, at long, value long")
    aggregates = {
        "total": sum_fold("value"),
        "low": min_fold("value"),
        "high": max_fold("value"),
    }
    expected = [
        (
            *fact,
            *(agg_func(_get_values_up_to(*fact[:2])) for agg_func in (sum, min, max)),
        )
        for fact in FACTS
    ]
    assert_rows_equal(
        with_running_aggregates(facts_df, ["key"], ["at"], block, **aggregates),
        expected,
    )


def test_as_of_join_returns_one_row_per_probe(spark):
    probe_rows = [
        (key, position) for key in "abc" for position in (-99, -40, 0, 0, 7, 2**62)
    ]
    probes_df = create_dataframe(
        spark, [*probe_rows, (None, 0), ("a", None)], "key string, at long"
    )
    facts_df = create_dataframe(spark, FACTS, "key string, at long, value long")
    expected = [(*probe, sum(_get_values_up_to(*probe))) for probe in probe_rows] + [
        (None, 0, None),
        ("a", None, None),
    ]
    assert_rows_equal(
        as_of_join(probes_df, facts_df, ["key"], "at", 6, total=sum_fold("value")),
        expected,
    )


def test_finds_offset_gaps_within_and_between_blocks(spark):
    offsets = [position for _, position, _ in FACTS[:40]] + [
        *range(60, 300),
        *range(301, 383),
        384,
        447,
    ]
    gaps = [
        (0, low + 1, high - 1, high - low - 1)
        for low, high in pairwise(sorted(offsets))
        if high > low + 1
    ]
    assert_rows_equal(
        find_gaps(
            create_dataframe(
                spark, [(0, offset) for offset in offsets], POSITION_SCHEMA
            ),
            offsets_per_block=4,
        ),
        gaps,
    )


def test_deltas_use_partition_and_offset_order_across_blocks(spark):
    history = [(0, 1, 1), (0, 2, 3), (0, 4, 3), (0, 50, 7), (1, 0, 2), (1, 1, 4)]
    updates = [
        (partition, offset, "A", count, 0, 5_000)
        for partition, offset, count in history
    ]
    deltas_df = compute_deltas(
        create_dataframe(
            spark, updates, build_schema(POSITION_SCHEMA, WINDOW_COUNT_SCHEMA)
        ),
        offsets_per_block=4,
    )
    assert [
        (row.delta, row.kind)
        for row in deltas_df.orderBy(*POSITION_SCHEMA.names).collect()
    ] == [
        (1, "first"),
        (2, "rise"),
        (0, "repeat"),
        (4, "rise"),
        (-5, "fall"),
        (2, "rise"),
    ]


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_exponential_smoothing_matches_recurrence_across_blocks(spark, weight):
    random = Random(5)
    start = -50_000
    level = 0.0
    rows = []
    expected = []
    for _ in range(6_000):
        step_ms = random.choice([5_000] * 200 + [1_234, 60_000, 20_000_000])
        count = random.choice([1, 7, 10**15])
        start = start + step_ms
        level = weight * count + level * (1 - weight) ** (step_ms / 5_000)
        rows.append(("A", count, start, start + 5_000))
        expected.append(("A", start, count, level))
    assert_rows_equal(
        smooth_exponentially(
            create_dataframe(spark, rows, WINDOW_COUNT_SCHEMA), weight
        ),
        expected,
    )


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    cycle_nodes = Random(1).sample(range(1_000, 1_300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(cycle_nodes + cycle_nodes[:1]),
        *[(2_500, node) for node in range(2_000, 3_000)],
    ]
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(
        create_dataframe(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    assert_rows_equal(
        components_df, [(node, node // 1_000 * 1_000) for node in nodes if node % 1_000]
    )

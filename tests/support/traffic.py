"""Synthetic out-of-order click traffic and strategies for splitting it into micro-batches."""

from collections.abc import Callable
from random import Random

from tests.support.rows import Click


def generate_out_of_order_clicks(
    seed: int = 0, num_partitions: int = 3, clicks_per_partition: int = 90
) -> list[Click]:
    random, clicks = Random(seed), []
    for partition in range(num_partitions):
        offset, now = random.randrange(2**33), 0
        for _ in range(clicks_per_partition):
            offset += random.choice([1, 1, 1, 9_000])
            now += random.choice([0, 0, 500, 1_000, 5_000, 11_000])
            event_ms = max(
                0, now - random.choice([0] * 6 + [1, 5_000, 12_000, 31_000, -7_000])
            )
            clicks.append(
                Click(
                    partition,
                    offset,
                    event_ms,
                    random.choice(["A", "A", "B", "", None]),
                    random.choice("xy"),
                )
            )
    return clicks


def _split_evenly(clicks: list[Click]) -> list[list[Click]]:
    """Split clicks into three batches, each containing a third of every partition."""
    return [
        [
            click
            for group in _group_by_partition(clicks)
            for index, click in enumerate(group)
            if 3 * index // len(group) == batch_index
        ]
        for batch_index in range(3)
    ]


def _group_by_partition(clicks: list[Click]) -> list[list[Click]]:
    return [
        [click for click in clicks if click.partition == partition]
        for partition in sorted({c.partition for c in clicks})
    ]


def _split_staggered(clicks: list[Click]) -> list[list[Click]]:
    """Batch partitions sequentially so that later partitions arrive after their windows have closed."""
    first, second, third = _group_by_partition(clicks)
    return [first, second[:30], second[30:] + third]


BATCH_SPLITTERS: dict[str, Callable[[list[Click]], list[list[Click]]]] = {
    "in_step": _split_evenly,
    "staggered": _split_staggered,
}

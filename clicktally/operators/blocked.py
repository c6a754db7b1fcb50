"""Window aggregates for skewed keys.

A window function shuffles all rows for a key to one task. These operators split each key into blocks,
so a task processes one block of one key and only per-block partial aggregates are shuffled further.
Key and order columns must not be null. The input is read twice, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import floor_div
from clicktally.sources.workspace import materialize

OFFSETS_PER_BLOCK = 16_384
_HASH_BLOCKS = 1_024

# A trailing sum replicates one span of rows into the next block, so larger blocks reduce duplication.
_SPANS_PER_BLOCK = 12


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_fold(value: Column | str) -> Fold:
    """Return a fold that computes the maximum, or null if there are no values."""
    return Fold(value, F.max, F.greatest)


def min_fold(value: Column | str) -> Fold:
    """Return a fold that computes the minimum, or null if there are no values."""
    return Fold(value, F.min, F.least)


def sum_fold(value: Column | str) -> Fold:
    """Return a fold that computes the sum, treating null partial sums as 0 when merging."""
    return Fold(
        value, F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block_size: int,
    **folds: Fold,
) -> DataFrame:
    """Add each fold as a running aggregate per key, including the current row and all its ties in ``order``.

    Each block covers a range of ``block_size`` values of the first order column, which must be an integer.
    """
    blocked = df.withColumn(
        "_block", F.call_function("div", F.col(order[0]), F.lit(block_size))
    )
    block_keys = [*by, "_block"]
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = _aggregate_across_blocks(blocked, by, preceding_blocks, folds)
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    return blocked.join(prefix_aggregates, block_keys, "left").select(
        *df.columns,
        *[
            fold.combine(
                F.col(f"_{name}"), fold.aggregate(fold.value).over(block_window)
            ).alias(name)
            for name, fold in folds.items()
        ],
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], salt_col: str, **folds: Fold
) -> DataFrame:
    """Add each fold as an aggregate over all rows with the same key. Keys are salted with a hash of ``salt_col``."""
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(salt_col), F.lit(_HASH_BLOCKS)))
    totals = _aggregate_across_blocks(blocked, by, Window.partitionBy(*by), folds)
    return blocked.join(totals, [*by, "_block"], "left").select(
        *df.columns, *[F.col(f"_{name}").alias(name) for name in folds]
    )


def _aggregate_across_blocks(
    blocked: DataFrame, by: Sequence[str], window: WindowSpec, folds: dict[str, Fold]
) -> DataFrame:
    """Compute each fold per block, then merge the partial results over ``window`` into ``_<name>``."""
    partials = blocked.groupBy(*by, "_block").agg(
        *[fold.aggregate(fold.value).alias(f"_{name}") for name, fold in folds.items()]
    )
    return partials.withColumns(
        {
            f"_{name}": fold.aggregate(f"_{name}").over(window)
            for name, fold in folds.items()
        }
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    order_col: str,
    block_size: int,
    **folds: Fold,
) -> DataFrame:
    """Add to each ``left`` row the folds over ``right`` rows with the same key at or before its ``order_col``.

    The inputs are unioned into one ordered sequence rather than joined pairwise, and duplicate lookups
    are computed once. The folds are null for a ``left`` row with a null key or ``order_col``.
    """
    join_keys = [*by, order_col]
    lookups = (
        left.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    combined = materialize(right.unionByName(lookups, allowMissingColumns=True))
    aggregated = with_running_aggregates(combined, by, [order_col], block_size, **folds)
    return left.join(
        aggregated.filter("_asked").select(*join_keys, *folds), join_keys, "left"
    )


def with_trailing_sum(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
    span: int,
    output_col: str,
) -> DataFrame:
    """Add a rolling sum of ``value_col`` per key over the inclusive range ``[time_col - span, time_col]``."""
    block_size = span * _SPANS_PER_BLOCK
    source_block = floor_div(time_col, block_size)
    blocked = df.withColumn(
        "_block",
        F.explode(
            F.sequence(source_block, floor_div(F.col(time_col) + span, block_size))
        ),
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(time_col)
    # Two expanding frames take a single pass, whereas Spark recomputes a sliding frame for every row.
    running_sum = F.sum(value_col).over(block_window)
    expired_sum = F.sum(value_col).over(
        block_window.rangeBetween(Window.unboundedPreceding, -span - 1)
    )
    return (
        blocked.withColumn(output_col, running_sum - coalesce_zero(expired_sum))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def top_n_with_share(
    counts: DataFrame, by: Sequence[str], item_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` items by ``count`` in each group, with their ``rank`` and ``share``.

    Ties are broken by ``item_col`` in code point order. Totals are aggregated separately from the ranking,
    which lets Spark apply the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("count"), item_col)
    top_items = counts.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= limit
    )
    totals = counts.groupBy(*by).agg(F.sum("count").alias("total"))
    share = F.col("count") / F.col("total")
    return top_items.join(totals, list(by)).select(
        *by, "rank", item_col, "count", share.alias("share")
    )

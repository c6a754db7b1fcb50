"""Reusable helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project expensive ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a predicate below a projection by inlining the projected expressions, but it never
    pushes one into a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column))
    )

"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_FIRST_MONDAY_MS = 4 * DAY_MS
# The Gregorian calendar repeats every 400 years.
_CYCLE_YEARS = 400
_CYCLE_MS = 146_097 * DAY_MS


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return _to_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` using integer arithmetic."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def week_start(ms: Column | str) -> Column:
    """Return the start of the UTC week (Monday) in epoch milliseconds."""
    return floor_to(_to_column(ms) - _FIRST_MONDAY_MS, WEEK_MS) + _FIRST_MONDAY_MS


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS))


def utc_hour(ms: Column | str) -> Column:
    """Extract the UTC hour of the day (0 to 23)."""
    return (F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def epoch_ms(column: Column | str, data_type: DataType) -> Column:
    """Convert a time column of type ``data_type`` to epoch milliseconds. Timestamps without a zone are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return F.unix_millis(column)
    if isinstance(data_type, TimestampNTZType):
        since_epoch = _to_column(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.floor(since_epoch.cast("decimal(20, 6)") * SECOND_MS).cast("long")
    if isinstance(data_type, IntegralType):
        return _to_column(column).cast("long")
    raise TypeError(
        f"a time must be a timestamp or epoch milliseconds, not {data_type.simpleString()}"
    )


def iso_instant(ms: Column | str) -> Column:
    """Format as an ISO-8601 UTC timestamp such as ``2025-03-01T08:00:05Z``, with milliseconds only if nonzero.

    Whole 400-year calendar cycles are factored out first to support timestamps outside Spark's date range.
    """
    day = utc_date(F.pmod(ms, F.lit(_CYCLE_MS)))
    year = F.year(day) + floor_div(ms, _CYCLE_MS) * _CYCLE_YEARS
    millis = F.pmod(ms, F.lit(SECOND_MS))
    return F.concat(
        F.when(year.between(0, 9999), _zero_pad("", year, 4)).otherwise(
            F.format_string("%+05d", year)
        ),
        _zero_pad("-", F.month(day)),
        _zero_pad("-", F.day(day)),
        _zero_pad("T", utc_hour(ms)),
        _zero_pad(":", (F.pmod(ms, F.lit(HOUR_MS)) / MINUTE_MS).cast("int")),
        _zero_pad(":", (F.pmod(ms, F.lit(MINUTE_MS)) / SECOND_MS).cast("int")),
        F.when(millis > 0, _zero_pad(".", millis, 3)).otherwise(""),
        F.lit("Z"),
    )


def _zero_pad(prefix: str, number: Column, width: int = 2) -> Column:
    return F.lpad(number.cast("string"), len(prefix) + width, prefix + "0" * width)

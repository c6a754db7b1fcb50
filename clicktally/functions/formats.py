"""Output formatting for record keys, record values, report lines and page paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import iso_instant
from clicktally.schemas import WINDOW_COUNT_SCHEMA

# Existing consumers and log searches depend on these formats.
_REPORT_LINE = "[AGGREGATION] Seller: %s | Count: %s | Window: %s to %s"
_CLICK_DESCRIPTION = "AdClick{sellerId='%s', adId='%s', timestamp=%s, pageUrl='%s'}"
_COUNT_VALUE = '{"seller_id":"%s","count":%s,"window_start":%s,"window_end":%s}'
_WINDOW_KEY = "%s@%s"


def _format_template(template: str, *values: Column | str) -> Column:
    """Substitute ``%s`` like ``format_string``, but parse the template only once. Return null if any value is null."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [
            (F.col(value) if isinstance(value, str) else value).cast("string"),
            F.lit(literal),
        ]
    return F.concat(*parts)


def json_value(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a compact JSON object, preserving field order and null fields."""
    return F.to_json(
        F.struct(*schema.names), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def window_key() -> Column:
    """Build the count record key, ``seller@window_start``. Seller IDs may contain ``@``, so split on the last one."""
    return _format_template(_WINDOW_KEY, "seller_id", "window_start")


def split_window_key(key: Column | str) -> tuple[Column, Column]:
    """Split a key built by ``window_key`` into the seller ID and the window start, both as strings."""
    window_start = F.substring_index(key, "@", -1)
    return F.left(key, F.length(key) - F.length(window_start) - 1), window_start


def format_count_value(*, escaped: bool = True) -> Column:
    """Serialize a count record's value. Legacy counters left the seller ID unescaped, which can produce invalid JSON."""
    raw_json = _format_template(_COUNT_VALUE, *WINDOW_COUNT_SCHEMA.names)
    return (
        F.when(needs_escaping("seller_id"), json_value(WINDOW_COUNT_SCHEMA)).otherwise(
            raw_json
        )
        if escaped
        else raw_json
    )


def needs_escaping(column_name: str) -> Column:
    """Check whether a string column contains a double quote, backslash or control character."""
    return F.col(column_name).rlike(r'["\\\x00-\x1f]')


def format_report_line() -> Column:
    """Format a window count as a human-readable line with UTC window bounds."""
    return _format_template(
        _REPORT_LINE,
        "seller_id",
        "count",
        iso_instant("window_start"),
        iso_instant("window_end"),
    )


def format_click_description() -> Column:
    """Format a typed click for display. Null strings render as ``null`` and a null timestamp as 0."""
    seller_id, ad_id, page_url = (
        F.coalesce(name, F.lit("null")) for name in ("seller_id", "ad_id", "page_url")
    )
    return _format_template(
        _CLICK_DESCRIPTION, seller_id, ad_id, coalesce_zero("payload_ts_ms"), page_url
    )


def page_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)

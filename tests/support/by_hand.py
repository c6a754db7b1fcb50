"""Pure Python reference implementations that process one record at a time."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal

from tests.support.rows import Click

FIELDS = ("seller_id", "ad_id", "timestamp", "page_url")
MALFORMED = object()


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=RawJsonNumber,
    parse_float=RawJsonNumber,
    parse_constant=_reject_json_constant,
)


def leading_value(value: bytes) -> object:
    try:
        return _DECODER.raw_decode(value.decode().lstrip(" \t\n\r"))[0]
    except ValueError:
        return MALFORMED


def get_json_type(value: object) -> str:
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    return json_types[type(value)]


def _time(value: object) -> int | None:
    if value is None:
        return 0
    if not isinstance(value, RawJsonNumber) and not (
        isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    ):
        return None
    # Decimal rejects extreme exponents, whereas float underflows to zero or overflows to infinity.
    number = Decimal(value) if 0.5 < abs(float(value)) < 1e20 else float(value)
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def decode(value: bytes | None) -> tuple | str:
    """Decode a record value into the four click fields, or return the rejection reason."""
    payload = None if value is None else leading_value(value)
    if payload is None:
        return "null_record"
    if payload is MALFORMED:
        return "malformed"
    if not isinstance(payload, dict):
        return "not_object"
    if set(payload) - set(FIELDS):
        return "unknown_field"
    seller, ad, timestamp, page = (payload.get(name) for name in FIELDS)
    if _time(timestamp) is None or any(
        isinstance(field, dict | list) for field in (seller, ad, page)
    ):
        return "wrong_type"
    seller, ad, page = (
        json.dumps(field) if isinstance(field, bool) else field
        for field in (seller, ad, page)
    )
    return seller, ad, _time(timestamp), page


def with_clock(clicks: Iterable[Click]) -> Iterator[tuple[Click, int]]:
    """Yield each click with a non-null seller, paired with its partition's stream time."""
    stream_times: dict[int, int] = {}
    for click in sorted(clicks, key=lambda click: click.offset):
        if click.seller is not None:
            stream_times[click.partition] = max(
                stream_times.get(click.partition, click.ms), click.ms
            )
            yield click, stream_times[click.partition]


def counted(
    clicks: Iterable[Click],
    size_ms: int = 5000,
    slide_ms: int = 5000,
    grace_ms: int = 0,
) -> Iterator[tuple[Click, int]]:
    """Yield (click, window start) for every window that contains the click and is still open."""
    for click, stream_time in with_clock(clicks):
        for start in range(
            click.ms // slide_ms * slide_ms, max(click.ms - size_ms, -1), -slide_ms
        ):
            if start + size_ms + grace_ms > stream_time:
                yield click, start


def window_counts(
    clicks: Iterable[Click],
    size_ms: int = 5000,
    slide_ms: int = 5000,
    grace_ms: int = 0,
) -> Counter:
    return Counter(
        (click.seller, start)
        for click, start in counted(clicks, size_ms, slide_ms, grace_ms)
    )


def sessions(clicks: Iterable[Click], gap_ms: int) -> list[tuple]:
    """Return the seller, first event time, last event time and click count of each session."""
    session_rows: list[tuple] = []
    for seller, event_ms in sorted((click.seller, click.ms) for click in clicks):
        if (
            session_rows
            and session_rows[-1][0] == seller
            and event_ms - session_rows[-1][2] <= gap_ms
        ):
            session_rows[-1] = (
                seller,
                session_rows[-1][1],
                event_ms,
                session_rows[-1][3] + 1,
            )
        else:
            session_rows.append((seller, event_ms, event_ms, 1))
    return session_rows

"""Generate a full set of edge-case click tables. All rows, including corrupt ones, are synthetic test data."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from clicktally import schemas
from clicktally.functions.times import DAY_MS, HOUR_MS
from tests.support.rows import Click, to_arrow_table, count_record, record

SELLERS = ["busy"] * 6 + [
    "Busy",
    "busy ",
    "",
    "null",
    "7",
    "a@b@5000",
    'q"uote',
    "back\\slash",
    "t\tab",
    "l\nine",
]
SELLERS += [
    "é",
    "é",
    "～",
    "\U0001f6d2",
    'x","count":1,"window_start":0,"window_end":5000}',
    ":",
]
ADS = ["ad", "ad", "Ad", "", None, "other", "～", "\U0001f6d2"]
PAGES = [
    None,
    "",
    "/",
    "?q",
    "#top?x",
    "/GOODS/1",
    "/goods/",
    "/goods/1/",
    "/search?q=/goods/1",
]

MARCH_15_MS = 1_741_996_800_000
FEBRUARY_14_MS = 1_739_491_200_000
# An hour skipped by the daylight saving transition in the test time zone.
DST_GAP_MS = 1_741_485_600_000

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" null ",
    b"\xff\xfe{}",
    b'{"seller_id":"cut',
    b"{'seller_id':'A'}",
    b'{"seller_id":"A",}',
    b'[{"seller_id":"A"}]',
    b'"text"',
    b"{}",
    b'{"seller_id":1.50,"ad_id":true,"timestamp":"-0012"}',
    b'{"seller_id":{"a":1},"seller_id":"last","timestamp":1.9e3} and more',
    b'{"seller\\u005fid":"\\u00e9\\/","timestamp":-0.5}',
    b'{"seller_id":"A","timestamp":9223372036854775808}',
    b'{"seller_id":"A","page_url":[]}',
    b'{"seller_id":"A","added":{"ad_id":[]}}',
    b'{"seller_id":"A","added":null,"timestamp":true}',
    b'{"SELLER_ID":"A","":0}',
]


def _generate_offsets(random: Random, count: int) -> list[int]:
    """Generate increasing offsets with small and large gaps so that they span many blocks."""
    offsets = [random.choice([0, 16_380, 2**40])]
    while len(offsets) < count:
        offsets.append(
            offsets[-1] + random.choice([1] * 12 + [2, 7, 16_384, 3_000_000])
        )
    return offsets


def _generate_timestamps(
    random: Random, start_ms: int, count: int, steps: list[int]
) -> list[tuple[int, int]]:
    """Generate (event time, arrival time) pairs, many on or next to a window boundary."""
    now, pairs = start_ms, []
    for _ in range(count):
        now += random.choice(steps)
        delay = random.choice(
            [0] * 14
            + [1, 4_999, 5_000, 10_000, 15_000, 30_000, 30_001, 61_000, DAY_MS, -6_000]
        )
        pairs.append((now - delay, now))
    return pairs


def _generate_click_records(random: Random) -> list[tuple]:
    rows = [
        record(7, 5, MARCH_15_MS, b"junk"),
        Click(8, 0, 3_000).record(),
        Click(8, 1, 0).record(),
    ]
    for partition, count in enumerate([300, 120, 60]):
        timestamps = _generate_timestamps(
            random,
            MARCH_15_MS - 200_000,
            count,
            [0, 0, 1, 999, 1_000, 2_500, 5_000, 30_000],
        )
        for offset, (event_ms, _) in zip(
            _generate_offsets(random, count), timestamps, strict=True
        ):
            event_ms = -1 if random.random() < 0.02 else event_ms
            click = Click(
                partition,
                offset,
                event_ms,
                random.choice([*SELLERS, None]),
                random.choice(ADS),
            )
            edge_case = record(
                partition,
                offset,
                event_ms,
                random.choice(EDGE_CASE_PAYLOADS),
                random.choice([None, "busy"]),
            )
            rows.append(edge_case if random.random() < 0.2 else click.record())
    return rows


def _generate_click_history(random: Random) -> list[tuple]:
    rows = []
    for partition, count in enumerate([500, 200, 100]):
        steps = [0, 0, 1, 999, 1_000, 2_500, 5_000, 30_000] * 4 + [HOUR_MS, 6 * HOUR_MS]
        timestamps = _generate_timestamps(
            random, FEBRUARY_14_MS - 3 * DAY_MS - 10_000, count, steps
        )
        for offset, (event_ms, arrival_ms) in zip(
            _generate_offsets(random, count), timestamps, strict=True
        ):
            seller = random.choice([*SELLERS, None])
            key = random.choice([seller, seller, None, "busy"])
            page = random.choice(
                [*PAGES[:6], f"/goods/{random.randrange(2_000)}?from=mail"] * 20 + PAGES
            )
            payload_ms = random.choice(
                [event_ms, event_ms, event_ms - 1, 0, -5, event_ms // 1000]
            )
            row = (
                partition,
                offset,
                event_ms,
                arrival_ms,
                key,
                seller,
                random.choice(ADS),
                payload_ms,
                page,
            )
            if rows and random.random() < 0.05:
                earlier_row = random.choice(rows)
                row = (
                    partition,
                    offset,
                    earlier_row[2],
                    arrival_ms,
                    key,
                    *earlier_row[5:],
                )
            rows += [row] * random.choice([1] * 20 + [2, 3])
    rows += [
        Click(9, offset, event_ms, "early").archived(FEBRUARY_14_MS)
        for offset, event_ms in enumerate([-5_001, -1, 0, -2])
    ]
    return rows + [rows[40]] * 400


def _generate_click_outbox(random: Random) -> list[tuple]:
    timestamps = [None, 0, -1, 4_999, 5_000, MARCH_15_MS, 2**62]
    choices = [*SELLERS, None], ADS, timestamps, PAGES
    return [(None,) * 4, (None, None, 0, None)] + [
        tuple(map(random.choice, choices)) for _ in range(200)
    ]


def _generate_window_start(random: Random) -> int:
    hours = random.choice([0, 1, 6, 23, 24, 25, 48])
    return (
        DST_GAP_MS
        - 2 * HOUR_MS
        + hours * HOUR_MS
        + 5_000 * random.choice([-1, 0, 1, 11, 59, 60, 61, 1_500])
    )


def _generate_count_records(random: Random) -> list[tuple]:
    rows = [record(5, 0, 0, None), count_record(6, 0, "zero", 0, 0)]
    for partition in range(3):
        for offset in _generate_offsets(random, 250):
            window_start = _generate_window_start(random)
            record_ms = window_start + random.choice([0, 1_000, 4_999, DAY_MS])
            seller = random.choice(SELLERS)
            count = random.randrange(14)
            *metadata, key, value = count_record(
                partition, offset, seller, window_start, count, record_ms
            )
            corrupt_variants = [
                (None, value),
                ("x" + key, value),
                (key.replace("@1", "@01"), value),
                (key, value + "\n"),
                (key, value[:-1]),
                (key, value.replace('"count":', '"count":0')),
                (key, value.replace('"count":', '"count":' + "1" * 18)),
                (key, None),
            ]
            rows.append(
                (
                    *metadata,
                    *(
                        random.choice(corrupt_variants)
                        if random.random() < 0.1
                        else (key, value)
                    ),
                )
            )
    return rows


def _generate_stored_counts(random: Random) -> list[tuple]:
    keys = {
        (
            random.choice(SELLERS),
            _generate_window_start(random) + random.choice([0] * 9 + [120]),
        )
        for _ in range(500)
    }
    keys |= {("early", -5_000), ("early", 0)}
    return [
        (seller, start, start + 5_000, random.choice([1, 1, 2, 9, 10, 60]))
        for seller, start in sorted(keys)
    ]


def _generate_count_lookups(random: Random) -> list[tuple]:
    rows = [(-1, "busy", -(2**62), 2**62, 0)]
    for lookup_id in range(300):
        start, end = (
            _generate_window_start(random) + random.choice([0, 0, 1, -1])
            for _ in range(2)
        )
        bounds = random.choice(
            [(start, end)] * 3 + [(end, end), (None, end), (start, None), (None, None)]
        )
        request_ms = end + random.choice([-1, 0, 1_000, 2 * DAY_MS])
        rows.append(
            (lookup_id, random.choice([*SELLERS, None, "unknown"]), *bounds, request_ms)
        )
    return rows


def _generate_offset_commits(random: Random, records: list[tuple]) -> list[tuple]:
    rows = [
        ("archiver", 99, 5, 0),
        ("seller-counter", 8, 2, 0),
        ("Archiver", 0, None, 0),
    ]
    for _ in range(30):
        partition, offset, *_ = random.choice(records)
        consumer_group = random.choice(["seller-counter", "archiver"])
        rows.append(
            (
                consumer_group,
                partition,
                random.choice([offset, offset, offset + 1, None]),
                random.randrange(3),
            )
        )
    return rows + rows[:5]


def _generate_events(random: Random) -> pa.Table:
    epoch_micros = [
        None,
        -1,
        0,
        1_000 * HOUR_MS - 1,
        1_000 * HOUR_MS,
        1_000 * DST_GAP_MS + 1,
    ]
    timestamps = pa.array(random.choices(epoch_micros, k=100), pa.timestamp("us"))
    return pa.table(
        {
            "ts": timestamps,
            "event_type": random.choices([None, "", "view", "View"], k=100),
        }
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    random = Random(seed)
    records = _generate_click_records(random)
    tables = {
        "click_records": (records, schemas.CLICK_RECORD_SCHEMA),
        "click_history": (
            _generate_click_history(random),
            schemas.ARCHIVED_CLICK_SCHEMA,
        ),
        "click_outbox": (_generate_click_outbox(random), schemas.CLICK_SCHEMA),
        "count_records": (_generate_count_records(random), schemas.COUNT_RECORD_SCHEMA),
        "stored_counts": (_generate_stored_counts(random), schemas.STORED_COUNT_SCHEMA),
        "count_lookups": (_generate_count_lookups(random), schemas.COUNT_LOOKUP_SCHEMA),
        "offset_commits": (
            _generate_offset_commits(random, records),
            schemas.OFFSET_COMMIT_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            to_arrow_table(random.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(_generate_events(random), output_dir / "events.parquet")

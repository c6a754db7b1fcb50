"""CLI option definitions, keyed by command parameter name."""

from datetime import UTC, date, datetime, timedelta

from clicktally.operators.clicks import TimeSource
from clicktally.operators.lateness import LatenessPolicy
from clicktally.streaming.running import AVAILABLE_NOW, Trigger


def instant(text: str) -> int:
    """Parse an ISO-8601 timestamp into epoch milliseconds, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        - datetime.fromtimestamp(0, UTC)
    ) // timedelta(milliseconds=1)


def trigger(text: str) -> Trigger:
    """Parse a trigger: a processing-time interval such as ``5 seconds``, or ``catch-up`` for available-now."""
    return AVAILABLE_NOW if text == "catch-up" else {"processingTime": text}


def _flag_option(text: str) -> dict:
    return {"action": "store_true", "help": text}


def _int_option(text: str) -> dict:
    return {"type": int, "metavar": "N", "help": f"{text} (default: %(default)s)"}


def _folder(text: str) -> dict:
    return {"metavar": "FOLDER", "help": text}


def _log(text: str) -> dict:
    return {"metavar": "LOG", "help": f"{text}: a folder or kafka://host:port/topic"}


OPTIONS = {
    "advance_ms": {
        "type": int,
        "metavar": "N",
        "help": "start a window this often, so that windows overlap",
    },
    "archive": _folder("typed archive of clicks"),
    "clicks": _folder("table of typed clicks"),
    "commits": _folder("table of committed offsets"),
    "counts": _folder("table with seller_id, count, window_start and window_end"),
    "data": _folder("folder with the click tables"),
    "distinct": _flag_option(
        "count a resent click once; needs strict lateness and --partitions"
    ),
    "first": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "first UTC day (default: the earliest)",
    },
    "gap_ms": _int_option("silence that ends a session"),
    "grace_ms": _int_option("how long past its end a window still takes clicks"),
    "group": {"help": "name of the reader"},
    "keep_ms": _int_option("how much of the newest data stays in windows"),
    "key": {
        "metavar": "SQL",
        "help": "expression over record_key and the click's fields to count by, not the seller",
    },
    "last": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "last UTC day (default: the latest)",
    },
    "lateness": {
        "choices": [policy.value for policy in LatenessPolicy],
        "help": "what happens to late clicks",
    },
    "load_id": {"help": "name of this load; one that was applied before is skipped"},
    "name": {"help": "name of the table or query"},
    "output": _folder("new folder for the result"),
    "partitions": {
        "type": int,
        "metavar": "N",
        "help": "number of partitions of the source; lets a topic skip ahead",
    },
    "quarantine": _folder("where to set bad records aside"),
    "receipts": _folder(
        "table that gets the partition and offset of each published click"
    ),
    "report": _folder("where to write a readable line for each update"),
    "send_no": {
        "type": int,
        "metavar": "N",
        "help": "number of this send; one that was made before is not repeated",
    },
    "sink": _log("log to write"),
    "sketches": _folder("new folder for the hourly sketches"),
    "source": _log("log to read"),
    "state": _folder("shared folder for saved progress"),
    "table": _folder("maintained table"),
    "threshold": _int_option("count that raises an alert"),
    "time": {
        "choices": [source.value for source in TimeSource],
        "help": "which time places a click in its window",
    },
    "to": {
        "type": instant,
        "metavar": "TIME",
        "help": "ISO-8601 time to replay from (default: the earliest record)",
    },
    "trigger": {
        "type": trigger,
        "metavar": "WHEN",
        "help": "time between micro-batches (default: '1 second'), or 'catch-up' to stop at the end of the log",
    },
    "unescaped": _flag_option(
        "the log is from an older counter, which did not escape sellers"
    ),
    "window_ms": _int_option("length of a window"),
}

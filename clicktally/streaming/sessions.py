"""Per-seller sessionization of the click stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.operators.windows import SESSION_GAP_MS, WindowConfig, sessionize_clicks
from clicktally.schemas import LONG, STRING, build_schema
from clicktally.streaming.clocked import ClickSource, StreamTimeBatch, StreamTimeJob
from clicktally.streaming.state import WindowTable

_SESSION_SCHEMA = build_schema(
    seller_id=STRING, session_start=LONG, session_end=LONG, count=LONG
)


class SessionTracker(StreamTimeJob):
    """Maintains a table of seller sessions, extending and merging them as clicks arrive.

    Clicks more than ``gap_ms`` behind their partition's stream time are dropped. Once every partition's stream time
    is more than two gaps past a session's end, the session can no longer change and is evicted from the active state.
    """

    _NAME = "sessions"

    def __init__(self, source: ClickSource, state: str, gap_ms: int = SESSION_GAP_MS):
        super().__init__(source, state, WindowConfig(gap_ms))
        self._gap_ms = gap_ms
        closes_at = F.col("session_end") + 2 * gap_ms + 1
        self._sessions = WindowTable(
            self._spark,
            self._state.path_of("sessions"),
            _SESSION_SCHEMA,
            closes_at,
            source.retain_s,
        )

    def sessions(self) -> DataFrame:
        """Return all sessions as of the latest micro-batch, including open ones and excluding superseded ones."""
        return self._sessions.read()

    def _process(self, batch: StreamTimeBatch) -> None:
        clicks = batch.timed_clicks().filter(
            F.col("stream_time_ms") - F.col("event_ms") <= self._gap_ms
        )
        sessions = sessionize_clicks(
            clicks,
            self._gap_ms,
            self._sessions.carried_into(batch.number, batch.newcomer_ms),
        )
        self._sessions.advance(
            batch.number, sessions, batch.slowest_active_ms, batch.newcomer_ms
        )

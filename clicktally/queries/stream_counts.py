"""Streaming click count queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.formats import page_path
from clicktally.functions.times import DAY_MS, MINUTE_MS, SECOND_MS
from clicktally.operators.changelog import (
    WINDOW_KEY,
    latest_counts,
    get_latest_records,
    read_updates,
)
from clicktally.operators.clicks import TimeSource, clicks_from_archive
from clicktally.operators.lateness import LatenessPolicy
from clicktally.operators.windows import WindowConfig
from clicktally.plans.count_table import CountTable
from clicktally.plans.publishing import send_clicks
from clicktally.queries.counts import LAST_30_SECONDS
from clicktally.queries.sql_views import (
    DECODED_CTE,
    LOGGED_CLICKS_CTE,
    ON_TIME_COUNTS_SELECT,
    build_clicks_cte,
    count_json_sql,
    floor_to_multiple_sql,
    sessionize_sql,
)
from clicktally.schemas import COUNT_RECORD_SCHEMA, WINDOW_COUNT_SCHEMA
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import FolderLog, Log
from clicktally.sources.replay import Replay
from clicktally.sources.workspace import create_workspace
from clicktally.streaming.aggregates import HeavyHitterAds, start_watermark_counter
from clicktally.streaming.application import start_counting, start_live_counting
from clicktally.streaming.clocked import ClickSource
from clicktally.streaming.counter import (
    COUNT_UPDATE_SCHEMA,
    PARTITION_COUNT_SCHEMA,
    ClickCounter,
    DistinctClickCounter,
    FinalCounter,
    open_windows,
    read_progress,
)
from clicktally.streaming.running import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    drain_and_stop,
)
from clicktally.streaming.sessions import SessionTracker
from clicktally.streaming.sinks import create_count_log_sink, create_report_sink


class CounterFolders:
    """A dedicated working directory for the state, quarantine and count log of one counter run."""

    def __init__(self, spark: SparkSession):
        self.root = create_workspace(spark)
        self.state = f"{self.root}/state"
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")
        self.count_log = FolderLog(
            spark, f"{self.root}/counts", COUNT_RECORD_SCHEMA
        ).create()
        self.sinks = [create_count_log_sink(self.count_log)]

    def source(self, log: Log) -> ClickSource:
        return ClickSource(log, self.quarantine)

    def published_counts(self) -> DataFrame:
        """Return the latest published count for each window."""
        return latest_counts(read_updates(self.count_log.read()))


def _prepare_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, CounterFolders]:
    return Replay.by_offset(Dataset(spark, data_dir).click_log()), CounterFolders(spark)


def stream_seller_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: count clicks, publish and report each update, and return the latest record per key."""
    replay, workspace = _prepare_replay(spark, data_dir)
    counter = ClickCounter(
        workspace.source(replay.log),
        workspace.state,
        [*workspace.sinks, create_report_sink(f"{workspace.root}/report")],
    )
    replay.play(counter.start(AS_FAST_AS_POSSIBLE))
    return get_latest_records(workspace.count_log.read())


STREAM_SELLER_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id || '@' || window_start AS record_key, {count_json_sql()} AS record_value FROM ({ON_TIME_COUNTS_SELECT})"""


def stream_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming counter with a custom grouping key: the page URL without its query string or fragment."""
    replay, workspace = _prepare_replay(spark, data_dir)
    source = ClickSource(replay.log, workspace.quarantine, key=page_path("page_url"))
    replay.play(
        ClickCounter(source, workspace.state, workspace.sinks).start(
            AS_FAST_AS_POSSIBLE
        )
    )
    return workspace.published_counts().withColumnRenamed("seller_id", "click_key")


STREAM_COUNTS_BY_KEY_SQL = f"""WITH {DECODED_CTE},
keyed AS (SELECT * REPLACE (regexp_extract(page_url, '^[^?#]*') AS seller_id) FROM decoded WHERE reason IS NULL),
{build_clicks_cte("keyed")}
SELECT seller_id AS click_key, count, window_start, window_end FROM ({ON_TIME_COUNTS_SELECT})"""


def counter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counter and return its summed progress metrics with the number of records in its count log."""
    replay, workspace = _prepare_replay(spark, data_dir)
    replay.play(
        ClickCounter(
            workspace.source(replay.log), workspace.state, workspace.sinks
        ).start(AS_FAST_AS_POSSIBLE)
    )
    progress = read_progress(spark, workspace.state).drop("batch")
    totals = progress.agg(
        F.count("*").alias("batches"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in progress.columns],
    )
    return totals.withColumn(
        "logged_updates", workspace.count_log.read().agg(F.count("*")).scalar()
    )


def stream_grace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the click stream with a 10-second grace period, reporting how many late clicks each window accepted."""
    replay, workspace = _prepare_replay(spark, data_dir)
    updates = BatchTable(spark, f"{workspace.root}/updates", COUNT_UPDATE_SCHEMA)
    counter = ClickCounter(
        workspace.source(replay.log),
        workspace.state,
        [updates.append],
        WindowConfig(grace_ms=10 * SECOND_MS),
    )
    replay.play(counter.start(AS_FAST_AS_POSSIBLE))
    # Both counts increase monotonically within a run, so the maximum is the latest published value.
    max_exprs = [F.max(name).alias(name) for name in ("count", "rescued")]
    return (
        updates.read()
        .groupBy(*WINDOW_KEY, "window_end")
        .agg(*max_exprs)
        .select(*COUNT_UPDATE_SCHEMA.names)
    )


STREAM_GRACE_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, window_start, window_end, count(*) FILTER (is_late) AS rescued
FROM clicks WHERE window_end + 10000 > stream_time_ms GROUP BY ALL"""


def stream_hopping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the click stream per seller in 30-second hopping windows that advance every 5 seconds."""
    replay, workspace = _prepare_replay(spark, data_dir)
    replay.play(
        ClickCounter(
            workspace.source(replay.log),
            workspace.state,
            workspace.sinks,
            LAST_30_SECONDS,
        ).start(AS_FAST_AS_POSSIBLE)
    )
    return workspace.published_counts()


STREAM_HOPPING_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, hop AS window_start, hop + 30000 AS window_end
FROM (SELECT seller_id, stream_time_ms, window_start - 5000 * unnest(range(6)) AS hop FROM clicks)
WHERE hop >= 0 AND hop + 30000 > stream_time_ms GROUP BY ALL"""


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's on-time clicks, deduplicating producer retries."""
    replay, workspace = _prepare_replay(spark, data_dir)
    num_partitions = (
        Dataset(spark, data_dir)
        .click_log()
        .read()
        .select("partition_id")
        .distinct()
        .count()
    )
    source = ClickSource(replay.log, workspace.quarantine, partitions=num_partitions)
    replay.play(
        DistinctClickCounter(source, workspace.state, workspace.sinks).start(
            AS_FAST_AS_POSSIBLE
        )
    )
    return workspace.published_counts()


STREAM_DEDUP_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id, count(DISTINCT (record_ms, ad_id, payload_ts_ms, page_url)) AS count, window_start, window_end
FROM clicks WHERE NOT is_late GROUP BY ALL"""


def stream_final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each partition's final window count once, when the window closes, for append-only consumers."""
    replay, workspace = _prepare_replay(spark, data_dir)
    final_counts = BatchTable(spark, f"{workspace.root}/finals", PARTITION_COUNT_SCHEMA)
    replay.play(
        FinalCounter(
            workspace.source(replay.log), workspace.state, [final_counts.append]
        ).start(AS_FAST_AS_POSSIBLE)
    )
    return final_counts.read()


_PARTITION_COUNTS_CTE = f"""WITH {LOGGED_CLICKS_CTE},
by_partition AS (
    SELECT partition_id, seller_id, count(*) AS count, window_start, window_end, final_ms
    FROM (SELECT *, max(record_ms) OVER (PARTITION BY partition_id) AS final_ms FROM clicks)
    WHERE NOT is_late GROUP BY ALL
)"""

STREAM_FINAL_COUNTS_SQL = f"{_PARTITION_COUNTS_CTE} SELECT * EXCLUDE (final_ms) FROM by_partition WHERE window_end <= final_ms"


def open_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the click stream, then read the open windows from the counter's saved state."""
    replay, workspace = _prepare_replay(spark, data_dir)
    replay.play(
        ClickCounter(workspace.source(replay.log), workspace.state, sinks=[]).start(
            AS_FAST_AS_POSSIBLE
        )
    )
    return open_windows(spark, workspace.state)


OPEN_WINDOW_COUNTS_SQL = f"""{_PARTITION_COUNTS_CTE}
SELECT * EXCLUDE (final_ms), final_ms AS stream_time_ms FROM by_partition WHERE window_end > final_ms"""


def stream_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream by seller and return the session table."""
    replay, workspace = _prepare_replay(spark, data_dir)
    tracker = SessionTracker(workspace.source(replay.log), workspace.state)
    replay.play(tracker.start(AS_FAST_AS_POSSIBLE))
    return tracker.sessions()


STREAM_SESSION_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
{sessionize_sql("(SELECT * FROM clicks WHERE stream_time_ms - record_ms <= 30000)")}"""


def stream_watermark_counts(
    spark: SparkSession, data_dir: str, batch_span_ms: int = 3 * DAY_MS
) -> DataFrame:
    """Replay the archive in arrival order and count clicks with a global 60-second watermark.

    Each micro-batch covers ``batch_span_ms`` of arrival time; shorter spans drop more late clicks.
    """
    replay = Replay.by_span(
        Dataset(spark, data_dir).click_history(),
        F.unix_millis("arrival_ts"),
        batch_span_ms,
    )
    workspace = CounterFolders(spark)
    clicks = clicks_from_archive(replay.log.read_stream())
    replay.play(
        start_watermark_counter(
            clicks,
            workspace.state,
            workspace.sinks,
            WindowConfig(grace_ms=MINUTE_MS),
            AS_FAST_AS_POSSIBLE,
        )
    )
    return workspace.published_counts()


def stream_approx_heavy_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter ads (at least 0.2% of the stream's clicks) using fixed-size state."""
    heavy_hitters = HeavyHitterAds(spark, create_workspace(spark))
    heavy_hitters.start(
        Dataset(spark, data_dir).click_log(in_any_order=True), AVAILABLE_NOW
    ).awaitTermination()
    return heavy_hitters.read()


def publish_count_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the outbox, count its clicks by payload time, publish the counts and read them back."""
    workspace = CounterFolders(spark)
    click_log = FolderLog(spark, f"{workspace.root}/clicks")
    send_clicks(Dataset(spark, data_dir).click_outbox(), click_log)
    source = ClickSource(click_log, workspace.quarantine, TimeSource.PAYLOAD)
    drain_and_stop(
        *start_counting(
            source,
            workspace.state,
            workspace.sinks,
            lateness=LatenessPolicy.KEEP,
            trigger=AS_FAST_AS_POSSIBLE,
        )
    )
    return workspace.published_counts()


PUBLISH_COUNT_READ_BACK_SQL = f"""
SELECT seller_id, count(*) AS count, window_start, window_start + 5000 AS window_end
FROM (SELECT seller_id, {floor_to_multiple_sql("coalesce(payload_ts_ms, 0)", 5000)} AS window_start FROM click_outbox)
WHERE seller_id IS NOT NULL AND window_start >= 0 GROUP BY ALL"""


def live_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher, counter and consumer concurrently over folder logs and return the consumer's table.

    Clicks are windowed by send time, so the windows differ between runs. Each seller's
    counts always sum to its number of clicks in the outbox.
    """
    outbox_replay = Replay.by_time(
        Dataset(spark, data_dir).click_outbox(), F.col("payload_ts_ms")
    )
    workspace = CounterFolders(spark)
    click_log = FolderLog(spark, f"{workspace.root}/clicks").create()
    count_table = CountTable(spark, f"{workspace.root}/table")
    queries = start_live_counting(
        outbox_replay.log.read_stream(),
        click_log,
        workspace.count_log,
        count_table,
        workspace.state,
    )
    try:
        outbox_replay.feed(queries[0])
    finally:
        drain_and_stop(*queries)
    return count_table.read().select(*WINDOW_COUNT_SCHEMA.names)

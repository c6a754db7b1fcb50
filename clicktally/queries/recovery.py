"""Recovery scenarios for the streaming counter: restart, crash, offset reset and consumer group takeover."""

from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from clicktally.functions.times import midnight_ms
from clicktally.operators.changelog import audit_repeated_updates, read_updates
from clicktally.queries.sql_views import (
    COMMITS_CTE,
    DECODED_CTE,
    LOGGED_CLICKS_CTE,
    ON_TIME_COUNTS_SELECT,
    build_clicks_cte,
)
from clicktally.queries.stream_counts import CounterFolders
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import Log
from clicktally.sources.replay import Replay
from clicktally.streaming.counter import ClickCounter
from clicktally.streaming.positions import commit_positions, reset, take_over
from clicktally.streaming.running import AS_FAST_AS_POSSIBLE, write_to_sinks
from clicktally.streaming.state import StateFolder

RESET_TIME_MS = midnight_ms(date(2025, 3, 15))
COUNTER_GROUP = "seller-counter"


class CrashDrill(Exception):
    """Injected failure used to exercise crash recovery."""


def resume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the counter halfway through the log, restart it from its checkpoint, and return the published counts."""
    replay = Replay.by_offset(Dataset(spark, data_dir).click_log())
    workspace = CounterFolders(spark)
    replay.play(
        ClickCounter(
            workspace.source(replay.log), workspace.state, workspace.sinks
        ).start(AS_FAST_AS_POSSIBLE),
        slices=1,
    )
    replay.play(
        ClickCounter(
            workspace.source(replay.log), workspace.state, workspace.sinks
        ).start(AS_FAST_AS_POSSIBLE)
    )
    return workspace.published_counts()


RESUME_COUNTS_SQL = f"WITH {LOGGED_CLICKS_CTE} {ON_TIME_COUNTS_SELECT}"


def exactly_once_count_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between publishing and checkpointing, restart, and audit the count log for duplicates."""
    replay = Replay.by_offset(Dataset(spark, data_dir).click_log())
    workspace = CounterFolders(spark)

    def publish_then_crash(updates: DataFrame, batch_label: str) -> None:
        write_to_sinks(updates, batch_label, workspace.sinks)
        raise CrashDrill("the updates are published and the progress is not saved")

    try:
        replay.play(
            ClickCounter(
                workspace.source(replay.log), workspace.state, [publish_then_crash]
            ).start(AS_FAST_AS_POSSIBLE)
        )
    except StreamingQueryException as exc:
        if CrashDrill.__name__ not in str(exc):
            raise
    replay.play(
        ClickCounter(
            workspace.source(replay.log), workspace.state, workspace.sinks
        ).start(AS_FAST_AS_POSSIBLE)
    )
    return audit_repeated_updates(read_updates(workspace.count_log.read()))


def _replay_and_count(log: Log, workspace: CounterFolders, state_dir: str) -> None:
    """Count the log in bounded, ordered batches, skipping records before the state's start offsets."""
    replay = Replay.by_offset(
        log, start=StateFolder(log.spark, state_dir).start_offsets()
    )
    replay.play(
        ClickCounter(workspace.source(replay.log), state_dir, workspace.sinks).start(
            AS_FAST_AS_POSSIBLE
        )
    )


def reset_and_replay(
    spark: SparkSession, data_dir: str, time_ms: int | None = RESET_TIME_MS
) -> DataFrame:
    """Count the log, reset the counter to ``time_ms``, and return the counts the second run publishes to a new log."""
    log = Dataset(spark, data_dir).click_log()
    initial_workspace = CounterFolders(spark)
    replay_workspace = CounterFolders(spark)
    _replay_and_count(log, initial_workspace, initial_workspace.state)
    reset(log, initial_workspace.state, time_ms)
    _replay_and_count(log, replay_workspace, initial_workspace.state)
    return replay_workspace.published_counts()


RESET_AND_REPLAY_SQL = f"""WITH {DECODED_CTE},
replayed AS (
    SELECT * FROM decoded
    QUALIFY max(record_ms) OVER (PARTITION BY partition_id ORDER BY record_offset) >= {RESET_TIME_MS}
),
{build_clicks_cte("(SELECT * FROM replayed WHERE reason IS NULL)")}
{ON_TIME_COUNTS_SELECT}"""


def take_over_from_commits(
    spark: SparkSession, data_dir: str, consumer_group: str = COUNTER_GROUP
) -> DataFrame:
    """Start a counter from the offsets committed by ``consumer_group``, commit new offsets, and return its counts."""
    dataset = Dataset(spark, data_dir)
    workspace = CounterFolders(spark)
    take_over(dataset.offset_commits(), consumer_group, workspace.state)
    _replay_and_count(dataset.click_log(), workspace, workspace.state)
    commit_positions(
        spark, workspace.state, consumer_group, f"{workspace.root}/commits"
    )
    return workspace.published_counts()


TAKE_OVER_FROM_COMMITS_SQL = f"""WITH {DECODED_CTE},{COMMITS_CTE},
unread AS (
    SELECT * FROM decoded LEFT JOIN (SELECT * FROM commits WHERE group_name = '{COUNTER_GROUP}') USING (partition_id)
    WHERE reason IS NULL AND (next_offset IS NULL OR record_offset >= next_offset)
),
{build_clicks_cte("unread")}
{ON_TIME_COUNTS_SELECT}"""

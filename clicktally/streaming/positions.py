"""Offset resets and commits for jobs that track per-partition stream time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.offsets import get_latest_commits, offsets_at_time
from clicktally.schemas import OFFSET_COMMIT_SCHEMA
from clicktally.sources.logs import Log
from clicktally.streaming.state import StateFolder


def reset(source: Log, state: str, time_ms: int | None = None) -> None:
    """Reset a stopped job to the earliest offsets, or to each partition's first record at or after ``time_ms``.

    The log is not modified. Previously published counts are not removed, so give the job a new
    sink if its consumers must not see them.
    """
    StateFolder(source.spark, state).reset(
        None if time_ms is None else offsets_at_time(source.read(), time_ms)
    )


def take_over(commits: DataFrame, group: str, state: str) -> None:
    """Reset a stopped job to the latest offsets committed by the consumer ``group``."""
    StateFolder(commits.sparkSession, state).reset(
        get_latest_commits(commits.filter(F.col("group_name") == group))
    )


def commit_positions(
    spark: SparkSession, state: str, group: str, output_path: str
) -> None:
    """Append the next offset of every partition the job has read to the commit table at ``output_path``."""
    offsets = StateFolder(spark, state).clocks().read()
    commit_metadata = {
        "group_name": F.lit(group),
        "commit_ts": F.date_trunc("millisecond", F.current_timestamp()),
    }
    offsets.withColumns(commit_metadata).select(*OFFSET_COMMIT_SCHEMA.names).write.mode(
        "append"
    ).parquet(output_path)

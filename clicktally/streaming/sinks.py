"""Sinks for count updates. File-based sinks are idempotent: a replayed micro-batch is written only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktally.plans.publishing import send_counts, write_report
from clicktally.sources.folders import Folder
from clicktally.sources.logs import Log
from clicktally.streaming.running import Sink


@dataclass(frozen=True)
class _NamedSink:
    """Wraps a sink so that its address appears in the job's logged settings."""

    address: str
    write: Sink

    def __call__(self, df: DataFrame, label: str) -> None:
        self.write(df, label)

    def __str__(self) -> str:
        return self.address


def create_count_log_sink(target: Log) -> Sink:
    """Create a sink that publishes each update as a keyed JSON record."""
    return _NamedSink(
        str(target), lambda updates, label: send_counts(updates, target, label)
    )


def create_report_sink(path: str) -> Sink:
    """Create a sink that writes a human-readable line for each update."""

    def write_batch(updates: DataFrame, label: str) -> None:
        Folder(updates.sparkSession, f"{path}/batch={label}").publish(
            lambda staging_path: write_report(updates, staging_path)
        )

    return _NamedSink(path, write_batch)

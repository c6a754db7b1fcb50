"""Progress logging for a running counter: startup settings and per-batch metrics."""

import json
import logging
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from clicktally.schemas import LONG, build_schema
from clicktally.sources.folders import Folder, create_empty_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Metrics for one micro-batch: its input ``records`` by outcome, and the number of count ``updates`` published."""

    batch: int
    records: int
    rejected: int
    no_seller: int
    late: int
    counted: int
    updates: int


def log_settings(**settings: object) -> None:
    logger.info(
        "Starting %s", " ".join(f"{name}={value}" for name, value in settings.items())
    )


class ProgressLog:
    """Writes progress as JSON lines to the application log and to a persistent directory."""

    _SCHEMA = build_schema(**{field.name: LONG for field in fields(Progress)})

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, progress: Progress) -> None:
        """Write a batch's progress record, unless an earlier attempt already did. Does not trigger a Spark job."""
        line = json.dumps(asdict(progress))
        spark = self._folder.spark
        if (self._folder / f"{progress.batch:010d}.json").publish(
            lambda staging_path: Folder(spark, staging_path).write_line(line)
        ):
            logger.info("Progress %s", line)

    def read(self) -> DataFrame:
        """Return one row per non-empty micro-batch."""
        if not self._folder.exists():
            return create_empty_df(self._folder.spark, self._SCHEMA)
        return self._folder.spark.read.schema(self._SCHEMA).json(self._folder.path)

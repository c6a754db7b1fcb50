"""Readers for a folder of click tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktally import schemas
from clicktally.sources.logs import FolderLog

_FILES_PER_BATCH = 10_000


class Dataset:
    """The tables in one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/{name}.parquet")

    def _log(self, name: str, schema: StructType, in_any_order: bool) -> FolderLog:
        """Open a log. Its files are unordered, so streams read them in one batch unless ``in_any_order`` is set."""
        max_files = _FILES_PER_BATCH if in_any_order else None
        return FolderLog(
            self._spark,
            f"{self._path}/{name}.parquet",
            schema,
            max_files_per_batch=max_files,
        )

    def click_log(self, *, in_any_order: bool = False) -> FolderLog:
        """Open the log of raw click records."""
        return self._log("click_records", schemas.CLICK_RECORD_SCHEMA, in_any_order)

    def count_log(self, *, in_any_order: bool = False) -> FolderLog:
        """Open the log of raw count records, written by a legacy counter that did not escape seller IDs."""
        return self._log("count_records", schemas.COUNT_RECORD_SCHEMA, in_any_order)

    def click_history(self) -> DataFrame:
        """Read the typed archive of the click log. Redelivered records are not deduplicated."""
        return self._table("click_history", schemas.ARCHIVED_CLICK_SCHEMA)

    def click_outbox(self) -> DataFrame:
        """Read the typed clicks that are waiting to be published."""
        return self._table("click_outbox", schemas.CLICK_SCHEMA)

    def stored_counts(self) -> DataFrame:
        """Read the stored window counts, normalized to ``WINDOW_COUNT_SCHEMA``."""
        counts = self._table("stored_counts", schemas.STORED_COUNT_SCHEMA)
        return counts.withColumnRenamed("click_count", "count").select(
            *schemas.WINDOW_COUNT_SCHEMA.names
        )

    def count_lookups(self) -> DataFrame:
        """Read the lookup requests for seller counts."""
        return self._table("count_lookups", schemas.COUNT_LOOKUP_SCHEMA)

    def offset_commits(self) -> DataFrame:
        """Read the offsets committed by click log consumers."""
        return self._table("offset_commits", schemas.OFFSET_COMMIT_SCHEMA)

    def events(self) -> DataFrame:
        """Read site events of all types. Another team owns this table, so its schema is inferred from the files."""
        return self._spark.read.parquet(f"{self._path}/events.parquet")

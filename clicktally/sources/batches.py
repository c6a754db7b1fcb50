"""Append-only outputs with exactly-once batch writes."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktally.schemas import (
    CLICK_RECORD_SCHEMA,
    POSITION_SCHEMA,
    STRING,
    build_schema,
)
from clicktally.sources.folders import Folder, create_empty_df


class BatchTable:
    """An append-only Parquet table with a ``batch=<label>`` folder for each batch.

    Batch writes are atomic and idempotent: an existing label is never written again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, label: str, split_by: Column | None = None) -> None:
        """Append a batch, optionally partitioned by ``split_by``, unless ``label`` already exists."""
        df = df.select(*self.schema.names, *([] if split_by is None else [split_by]))
        writer = df.write.partitionBy(df.columns[len(self.schema) :])
        (self._folder / f"batch={label}").publish(writer.parquet)

    def read(self, label_prefix: str = "") -> DataFrame:
        """Read all batches whose label starts with ``label_prefix``."""
        if not label_prefix:
            return self._folder.read_if_exists(self.schema)
        pattern = f"batch={label_prefix}*"
        if self._folder.last_child(pattern) is None:
            return create_empty_df(self._folder.spark, self.schema)
        return (self._folder / pattern).read(self.schema)


class Quarantine:
    """A dead-letter store for one log's rejected records, each saved in full with its rejection ``reason``.

    Releasing records only marks them as released, so it is safe while a stream is still appending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        record_schema: StructType = CLICK_RECORD_SCHEMA,
    ):
        self._records = BatchTable(
            spark, f"{path}/records", build_schema(record_schema, reason=STRING)
        )
        self._released = BatchTable(spark, f"{path}/released", POSITION_SCHEMA)

    def add(self, records: DataFrame, label: str | None = None) -> None:
        """Quarantine records. Pass a ``label`` to make batch retries idempotent."""
        # Rejected records are sparse across input partitions; rebalance to avoid small files.
        self._records.append(
            records.select(*self._records.schema.names).hint("rebalance"),
            label or uuid4().hex,
        )

    def release(self, records: DataFrame, label: str) -> None:
        """Mark records as released, keyed by partition and offset."""
        self._released.append(records, label)

    def read(self) -> DataFrame:
        """Return the unreleased records, deduplicated across runs by partition and offset."""
        unreleased = self._records.read().join(
            self._released.read(), POSITION_SCHEMA.names, "left_anti"
        )
        return unreleased.dropDuplicates(POSITION_SCHEMA.names)

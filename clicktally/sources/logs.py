"""Partitioned logs of keyed records, backed by a folder or a Kafka topic.

Both backends expose the same columns: ``partition_id``, ``record_offset``, ``record_ts``, ``topic``,
``record_key`` and ``record_value``. Offsets define the order within a partition and may have gaps.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktally.schemas import CLICK_RECORD_SCHEMA, NEXT_OFFSET_SCHEMA
from clicktally.sources.folders import Folder, create_literal_df
from clicktally.sources.tables import estimate_size_bytes, write_with_metrics

logger = logging.getLogger(__name__)

_TOPIC_SCHEME = "kafka://"
_KAFKA_EARLIEST_OFFSET = -2
_FOLDER_PARTITIONS = 3
_MIN_BYTES_PER_TASK = 512 * 1024
_BYTES_PER_SPLIT = 4 * 1024 * 1024
_MAX_APPEND_TASKS = 1 << 14
# Number of low bits that monotonically_increasing_id uses for the row number within a task.
_ROW_NUMBER_BITS = 33

Offsets = Mapping[int, int]
"""The next offset to read per partition. Unlisted partitions are read from their earliest record."""


def fetch_offsets(offsets_df: DataFrame) -> dict[int, int]:
    """Collect the non-null ``next_offset`` of each ``partition_id`` from a DataFrame with one row per partition."""
    return dict(offsets_df.select(*NEXT_OFFSET_SCHEMA.names).dropna().collect())


def is_at_or_after_offsets(offsets: Offsets) -> Column:
    """Match records at or after ``offsets``, using a binary search over literals to allow predicate pushdown."""

    def build_predicate(entries: list[tuple[int, int]]) -> str:
        middle = len(entries) // 2
        partition, offset = entries[middle]
        if not middle:
            return f"(partition_id <> {partition:d} OR record_offset >= {offset:d})"
        lower = build_predicate(entries[:middle])
        upper = build_predicate(entries[middle:])
        return f"(partition_id < {partition:d} AND {lower} OR partition_id >= {partition:d} AND {upper})"

    return F.expr(build_predicate(sorted(offsets.items()))) if offsets else F.lit(True)


class Log(ABC):
    """A log that supports batch reads, streaming reads and appends."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark = spark
        self.schema = schema

    def create(self) -> "Log":
        """Initialize an empty log so a stream can start. A no-op for topics, which are created on the broker."""
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records currently in the log."""

    def read_for_decoding(self) -> DataFrame:
        """Read all records, partitioned so that expensive per-record work uses all cores."""
        return self.read()

    @abstractmethod
    def read_stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        """Stream records from ``start_offsets`` (default: earliest), or resume from the query's checkpoint."""

    @abstractmethod
    def append(self, records: DataFrame, label: str | None = None) -> DataFrame | None:
        """Append rows of ``record_key`` and ``record_value``, timestamped with the send time.

        Records with the same key go to the same partition. ``label`` identifies the batch so that retries
        can be detected. Persistent write failures fail the job. Returns the written records with their
        assigned partitions and offsets, or None if the backend cannot report them.
        """

    def forward(self, records: DataFrame, label: str) -> None:
        """Copy records from another log, preserving partitions, offsets and timestamps if the backend allows.

        Do not mix ``forward`` and ``append`` on the same log, since they assign offsets independently.
        """
        self.append(records, label)


class FolderLog(Log):
    """A log backed by Parquet files. Each append writes one folder atomically and is idempotent per label.

    Streams read files in arrival order and jobs sort each micro-batch by offset.
    ``max_files_per_batch`` is therefore safe for order-dependent jobs only if individual files, not
    just whole appends, arrive in offset order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = CLICK_RECORD_SCHEMA,
        *,
        partitions: int = _FOLDER_PARTITIONS,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(spark, schema)
        self._folder = Folder(spark, path)
        self._partitions = partitions
        # By default Spark ignores files over a week older than the newest, which can skip copied files.
        self._stream_options = {"maxFileAge": "100000d"}
        if max_files_per_batch:
            self._stream_options["maxFilesPerTrigger"] = max_files_per_batch
        self._last_known: int | None = None

    def __str__(self) -> str:
        return self._folder.path

    def create(self) -> "FolderLog":
        self._folder.create()
        return self

    def read(self) -> DataFrame:
        return self._folder.read(self.schema).filter(
            is_at_or_after_offsets(self._first_offsets())
        )

    def read_for_decoding(self) -> DataFrame:
        # Spark splits files by size, so a small, highly compressed log would get only one or two tasks.
        records = self.read()
        size_bytes = estimate_size_bytes(records)
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_TASK,
        )
        return (
            records.repartition(num_tasks, "record_offset")
            if num_tasks > max(1, size_bytes // _BYTES_PER_SPLIT)
            else records
        )

    def read_stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **self._stream_options
        )
        return reader.parquet(self._folder.path).filter(
            is_at_or_after_offsets(
                _merge_max_offsets(self._first_offsets(), start_offsets or {})
            )
        )

    def append(self, records: DataFrame, label: str | None = None) -> DataFrame:
        # Interleave offsets across tasks to avoid a shuffle and keep hot keys spread over many files.
        row_in_task = F.monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        log_records = records.coalesce(_MAX_APPEND_TASKS).withColumns(
            {
                "partition_id": F.pmod(
                    F.xxhash64("record_key"), F.lit(self._partitions)
                ),
                "record_offset": self._next_offset()
                + row_in_task * _MAX_APPEND_TASKS
                + F.spark_partition_id(),
                "record_ts": F.date_trunc("millisecond", F.current_timestamp()),
                "topic": F.lit(self._folder.name),
                "record_value": F.col("record_value").cast(
                    self.schema["record_value"].dataType
                ),
            }
        )
        return self._add_batch(log_records, label or uuid4().hex).read(self.schema)

    def forward(self, records: DataFrame, label: str) -> None:
        self._add_batch(records, label)

    def trim(
        self, cutoff_offsets: Offsets, archive_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Trim records below ``cutoff_offsets`` once ``archive_fn`` has saved them under the given label.

        The trim plan is persisted first. If the job is interrupted, the next call completes it with the same records
        and label. As in Kafka, the log start offsets advance immediately and ``spent_files`` can be deleted later.
        """
        self._finish_trim(archive_fn)
        current_offsets = self._first_offsets()
        if (
            new_offsets := _merge_max_offsets(current_offsets, cutoff_offsets)
        ) != current_offsets:
            plan_dir = (
                self._folder
                / f"_trim-{len(self._folder.children('_start-*')):010d}-{uuid4().hex}"
            )
            plan_dir.publish(
                lambda path: create_literal_df(
                    self.spark, new_offsets.items(), NEXT_OFFSET_SCHEMA
                ).write.parquet(f"{path}/at")
            )
            self._finish_trim(archive_fn)

    def spent_files(self) -> DataFrame:
        """Return the ``path`` of each file whose records have all been trimmed."""
        records = self._folder.read(self.schema).withColumn(
            "wanted", is_at_or_after_offsets(self._first_offsets())
        )
        files = records.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.max("wanted").alias("wanted")
        )
        return files.filter(~F.col("wanted")).select("path")

    def _finish_trim(self, archive_fn: Callable[[DataFrame, str], None]) -> None:
        if plan_dir := self._folder.last_child("_trim-*"):
            label = plan_dir.name.removeprefix("_trim-")
            archive_fn(
                self.read().filter(
                    ~is_at_or_after_offsets(
                        fetch_offsets((plan_dir / "at").read(NEXT_OFFSET_SCHEMA))
                    )
                ),
                label,
            )
            plan_dir.move_to(self._folder / f"_start-{label}")

    def _first_offsets(self) -> Offsets:
        offsets_dir = self._folder.last_child("_start-*")
        return (
            fetch_offsets((offsets_dir / "at").read(NEXT_OFFSET_SCHEMA))
            if offsets_dir
            else {}
        )

    def _add_batch(self, records: DataFrame, label: str) -> Folder:
        """Write the batch unless one with this label already exists, and return its folder."""
        # Labels are indexed before the batch is written, so an entry is valid only if the batch's label matches.
        index_entry = self._folder / "_labels" / label
        if (batch_id := index_entry.noted("batch")) and self._batch(
            int(batch_id)
        ).noted("label") == label:
            return self._batch(int(batch_id))
        batch_dir = self._batch(self._last_batch() + 1)
        next_offset = self._next_offset()

        def write_batch(path: str) -> None:
            max_offset = write_with_metrics(
                records.select(*self.schema.names), path, last=F.max("record_offset")
            )["last"]
            Folder(self.spark, path).note(
                label=label,
                next=(
                    next_offset
                    if max_offset is None
                    else max(next_offset, max_offset + 1)
                ),
            )

        index_entry.note(batch=batch_dir.value)
        if batch_dir.publish(write_batch) is None:
            raise FileExistsError(
                f"another job wrote {batch_dir.path} at the same time"
            )
        return batch_dir

    def _batch(self, batch_id: int) -> Folder:
        return self._folder / f"batch={batch_id:010d}"

    def _last_batch(self) -> int:
        """Return the latest batch ID, or -1. The folder is listed once; later calls only probe for subsequent IDs."""
        if self._last_known is None:
            latest_dir = self._folder.last_child("batch=*")
            self._last_known = (
                int(latest_dir.value.partition("-")[0]) if latest_dir else -1
            )
        while self._batch(self._last_known + 1).exists():
            self._last_known += 1
        return self._last_known

    def _next_offset(self) -> int:
        """Return the maximum offset plus one. Only externally written logs require a scan to find it."""
        if stored_offset := self._batch(self._last_batch()).noted("next"):
            return int(stored_offset)
        if self._folder.last_child("[!_.]*") is None:
            return 0
        return (
            self._folder.read(self.schema)
            .agg(F.coalesce(F.max("record_offset") + 1, F.lit(0)))
            .first()[0]
        )


def _merge_max_offsets(left: Offsets, right: Offsets) -> dict[int, int]:
    return {
        **left,
        **{
            partition: max(offset, left.get(partition, offset))
            for partition, offset in right.items()
        },
    }


class KafkaTopicLog(Log):
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once: a retried batch may be sent twice. Counts are absolute, so consumers that keep
    the latest record per key are unaffected. The connector needs a starting offset for every partition,
    so seeking to specific offsets requires the number of ``partitions``.
    """

    # Wait for all in-sync replicas to acknowledge each record, and retry failed sends.
    _DELIVERY = {"kafka.acks": "all", "kafka.retries": "3"}

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        schema: StructType = CLICK_RECORD_SCHEMA,
        *,
        partitions: int | None = None,
        max_records_per_batch: int = 500_000_000,
        max_records_per_task: int = 1_000_000,
    ):
        super().__init__(spark, schema)
        self._servers = bootstrap_servers
        self._topic = topic
        self._partitions = partitions
        connection_options = {"kafka.bootstrap.servers": bootstrap_servers}
        self.write_options = {**connection_options, **self._DELIVERY, "topic": topic}
        self.read_options = {
            **connection_options,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(max_records_per_task),
        }
        self.stream_options = {
            **self.read_options,
            "maxOffsetsPerTrigger": str(max_records_per_batch),
        }

    def __str__(self) -> str:
        return f"{_TOPIC_SCHEME}{self._servers}/{self._topic}"

    def read(self) -> DataFrame:
        return self.from_connector(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def read_stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        messages = (
            self.spark.readStream.format("kafka")
            .options(**self.options_from(start_offsets or {}))
            .load()
        )
        return self.from_connector(messages).filter(
            is_at_or_after_offsets(start_offsets or {})
        )

    def options_from(self, start_offsets: Offsets) -> dict[str, str]:
        """Return stream options that seek to ``start_offsets``, if the number of partitions is known."""
        if not start_offsets:
            return self.stream_options
        if self._partitions is None:
            logger.warning(
                "Reading %s from its earliest record; give its number of partitions to skip ahead",
                self,
            )
            return self.stream_options
        offsets = {
            partition: start_offsets.get(partition, _KAFKA_EARLIEST_OFFSET)
            for partition in range(self._partitions)
        }
        return {
            **self.stream_options,
            "startingOffsets": json.dumps({self._topic: offsets}),
        }

    def append(self, records: DataFrame, label: str | None = None) -> None:
        self.to_connector(records).write.format("kafka").options(
            **self.write_options
        ).save()

    def from_connector(self, messages: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to this log's schema."""
        kafka_columns = ("partition", "offset", "timestamp", "topic", "key", "value")
        column_mapping = zip(kafka_columns, self.schema, strict=True)
        return messages.select(
            *[
                F.col(column).cast(field.dataType).alias(field.name)
                for column, field in column_mapping
            ]
        )

    @staticmethod
    def to_connector(records: DataFrame) -> DataFrame:
        """Convert records to the UTF-8 encoded keys and values that the Kafka connector sends."""
        return records.select(
            *[
                F.col(f"record_{column}").cast("binary").alias(column)
                for column in ("key", "value")
            ]
        )


def open_log(
    spark: SparkSession,
    uri: str,
    schema: StructType = CLICK_RECORD_SCHEMA,
    partitions: int | None = None,
) -> Log:
    """Open a Kafka log if ``uri`` is ``kafka://host:port[,host:port]/topic``, otherwise a folder log at that path."""
    if not uri.startswith(_TOPIC_SCHEME):
        return FolderLog(
            spark, uri, schema, partitions=partitions or _FOLDER_PARTITIONS
        )
    bootstrap_servers, _, topic = uri.removeprefix(_TOPIC_SCHEME).partition("/")
    if not bootstrap_servers or not topic:
        raise ValueError(f"expected {_TOPIC_SCHEME}host:port/topic, got {uri}")
    return KafkaTopicLog(spark, bootstrap_servers, topic, schema, partitions=partitions)

"""Helpers for building small test tables and logs. All test sellers, ads and payloads are synthetic."""

import json
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from clicktally.schemas import CLICK_RECORD_SCHEMA
from clicktally.sources.logs import FolderLog


class Click(NamedTuple):
    partition: int
    offset: int
    ms: int
    seller: str | None = "A"
    ad: str | None = "ad"

    def record(self) -> tuple:
        """Return this click as a raw log row."""
        payload = {
            "seller_id": self.seller,
            "ad_id": self.ad,
            "timestamp": self.ms,
            "page_url": "/goods/x",
        }
        return record(
            self.partition,
            self.offset,
            self.ms,
            compact_json(payload).encode(),
            self.seller,
        )

    def archived(
        self, arrival_ms: int | None = None, page: str | None = "/goods/x"
    ) -> tuple:
        """Return this click as an archive row."""
        arrival_ms = self.ms if arrival_ms is None else arrival_ms
        return (
            self.partition,
            self.offset,
            self.ms,
            arrival_ms,
            self.seller,
            self.seller,
            self.ad,
            self.ms,
            page,
        )


def compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def record(
    partition: int,
    offset: int,
    ms: int,
    value: bytes | str | None,
    key: str | None = None,
) -> tuple:
    return (partition, offset, ms, "log", key, value)


def count_record(
    partition: int, offset: int, seller: str, window_start: int, count: int, ms: int = 0
) -> tuple:
    """Build a count log row without JSON-escaping the seller ID."""
    value = f'{{"seller_id":"{seller}","count":{count},"window_start":{window_start},"window_end":{window_start + 5000}}}'
    return record(partition, offset, ms, value, f"{seller}@{window_start}")


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Input timestamps are epoch milliseconds."""
    rows, arrow_schema = list(rows), to_arrow_schema(schema)
    arrow_types = [
        (
            pa.timestamp("ms", "UTC")
            if isinstance(field.dataType, TimestampType)
            else arrow_schema.field(field.name).type
        )
        for field in schema
    ]
    columns = [
        pa.array([row[index] for row in rows], arrow_type)
        for index, arrow_type in enumerate(arrow_types)
    ]
    return pa.table(columns, names=schema.names).cast(arrow_schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


class GrowingLog(FolderLog):
    """A FolderLog that lets tests append records with explicit partitions and offsets."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = CLICK_RECORD_SCHEMA
    ):
        super().__init__(spark, path, schema)
        self.path = Path(path)
        self.path.mkdir()

    def add(self, rows: Iterable[tuple]) -> "GrowingLog":
        rows = [row.record() if isinstance(row, Click) else row for row in rows]
        staging_path = self.path / "_arriving"
        pq.write_table(to_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.path / f"{len(list(self.path.iterdir())):05d}.parquet")
        return self


def run_micro_batches(
    query, log: GrowingLog, batches: Iterable[Iterable[tuple]] = ()
) -> None:
    """Process a running query's backlog, feed it each batch as a separate micro-batch, then stop it."""
    try:
        query.processAllAvailable()
        for batch in batches:
            log.add(batch)
            query.processAllAvailable()
    finally:
        query.stop()


def read_files(directory: str) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }

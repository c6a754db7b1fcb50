"""Tests for folders, logs, tables and replays."""

import json
import os
import re
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicktally.functions.times import DAY_MS
from clicktally.schemas import (
    CLICK_RECORD_SCHEMA,
    COUNT_RECORD_SCHEMA,
    LONG,
    build_schema,
)
from clicktally.sources.batches import BatchTable
from clicktally.sources.folders import Folder
from clicktally.sources.logs import (
    FolderLog,
    KafkaTopicLog,
    is_at_or_after_offsets,
    open_log,
)
from clicktally.sources.replay import Replay
from clicktally.sources.tables import ChangelogTable, DailyTable, SnapshotTable
from clicktally.sources.workspace import create_workspace
from clicktally.streaming.intake import start_landing
from clicktally.streaming.running import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    start_foreach_batch,
)
from tests.support.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.support.rows import Click, GrowingLog, read_files, create_dataframe
from tests.support.traffic import generate_out_of_order_clicks

TIMESTAMPED_SCHEMA = build_schema(ms=LONG, value=LONG)
KEY_VALUE_SCHEMA = "record_key string, record_value string"


def test_batch_append_is_atomic_and_idempotent(spark, work):
    table = BatchTable(spark, work, build_schema(id=LONG))
    failing_df = spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, "first")
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    table.append(spark.range(5), "first")
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_folder_log_partitions_by_key_and_preserves_append_order(spark, work):
    log = FolderLog(spark, work, COUNT_RECORD_SCHEMA, partitions=4)
    for label in ("a", "empty", "b", "a", "c"):
        keys = [] if label == "empty" else [f"key{index % 9}" for index in range(30)]
        log.append(
            create_dataframe(
                spark, [(key, label) for key in keys], KEY_VALUE_SCHEMA
            ).repartition(3),
            label,
        )
    records = log.read().orderBy("record_offset").collect()
    assert [row.record_value for row in records] == ["a"] * 30 + ["b"] * 30 + ["c"] * 30
    assert len({row.record_offset for row in records}) == 90
    assert len({(row.record_key, row.partition_id) for row in records}) == 9
    assert 1 < len({row.partition_id for row in records}) <= 4


def test_open_log_resolves_kafka_uris_and_folder_paths(spark, work):
    topic = open_log(spark, "kafka://one:9092,two:9092/clicks")
    assert topic.stream_options["subscribe"] == topic.write_options["topic"] == "clicks"
    assert topic.stream_options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert topic.stream_options["startingOffsets"] == "earliest"
    assert (
        topic.write_options["kafka.acks"],
        topic.write_options["kafka.retries"],
    ) == ("all", "3")
    assert isinstance(open_log(spark, work), FolderLog)
    with pytest.raises(ValueError):
        open_log(spark, "kafka://one:9092")


def test_kafka_messages_map_to_folder_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = create_dataframe(
        spark, [("é".encode(), b"\xff", "clicks", 2, 7, 1_000)], kafka_schema
    )
    records_df = KafkaTopicLog(spark, "one:9092", "clicks").from_connector(messages_df)
    assert (
        records_df.collect()
        == create_dataframe(
            spark, [(2, 7, 1_000, "clicks", "é", b"\xff")], CLICK_RECORD_SCHEMA
        ).collect()
    )
    assert records_df.schema == CLICK_RECORD_SCHEMA
    assert collect_rows(KafkaTopicLog.to_connector(records_df)) == [
        ("é".encode(), b"\xff")
    ]


def test_daily_table_overwrites_only_specified_days(spark, work):
    table = DailyTable(spark, work, TIMESTAMPED_SCHEMA, time="ms")
    table.replace_days(
        create_dataframe(
            spark, [(-1, 1), (0, 1), (DAY_MS, 1), (2**62, 1)], TIMESTAMPED_SCHEMA
        )
    )
    original_df = table.read()
    table.replace_days(
        create_dataframe(spark, [(5, 2)], TIMESTAMPED_SCHEMA), also=[date(1970, 1, 2)]
    )
    assert_rows_equal(
        table.read(),
        [(-1, 1, date(1969, 12, 31)), (5, 2, date(1970, 1, 1)), (2**62, 1, date.max)],
    )
    assert original_df.count() == 4


def test_table_cleanup_deletes_only_expired_files_from_current_run(spark, work):
    def write_batches(batch_ids):
        daily_table = DailyTable(
            spark, f"{work}/daily", TIMESTAMPED_SCHEMA, "ms", retain_s=0
        )
        snapshot_table = SnapshotTable(
            spark, f"{work}/state", TIMESTAMPED_SCHEMA, retain_s=0
        )
        for batch_id in batch_ids:
            daily_table.replace_days(
                create_dataframe(spark, [(0, batch_id)], TIMESTAMPED_SCHEMA)
            )
            snapshot_table.save(
                create_dataframe(spark, [(0, batch_id)], TIMESTAMPED_SCHEMA), batch_id
            )
        return daily_table.read().first().value, snapshot_table.read().first().value

    write_batches([0])
    previous_run_files = read_files(work)
    assert write_batches([1, 2, 3, 4]) == (4, 4)
    assert previous_run_files.items() <= read_files(work).items()
    for name, expected_values in (("daily", [0, 4]), ("state", [0, 3, 4])):
        retained_df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{work}/{name}"
        )
        assert_rows_equal(retained_df.select("value"), zip(expected_values))


def test_read_snapshot_remains_valid_after_twenty_writes(spark, work):
    daily_table = DailyTable(spark, f"{work}/daily", TIMESTAMPED_SCHEMA, "ms")
    snapshot_table = SnapshotTable(spark, f"{work}/state", TIMESTAMPED_SCHEMA)
    initial_dfs = []
    for batch_id in range(21):
        daily_table.replace_days(
            create_dataframe(spark, [(0, batch_id)], TIMESTAMPED_SCHEMA)
        )
        snapshot_table.save(
            create_dataframe(spark, [(0, batch_id)], TIMESTAMPED_SCHEMA), batch_id
        )
        initial_dfs = initial_dfs or [daily_table.read(), snapshot_table.read()]
    assert [df.first().value for df in initial_dfs] == [0, 0]


def test_changelog_table_writes_only_deltas_between_full_snapshots(
    spark, work, monkeypatch
):
    monkeypatch.setattr(ChangelogTable, "_WHOLE_EVERY", 3)
    table = ChangelogTable(
        spark,
        work,
        TIMESTAMPED_SCHEMA,
        lambda df: df.groupBy("ms").agg(F.sum("value").alias("value")),
        0,
    )
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.save(
            create_dataframe(spark, [(batch_id % 2, 1)], TIMESTAMPED_SCHEMA), batch_id
        )
    assert_rows_equal(table.read(), [(0, 3), (1, 2)])
    assert_rows_equal(
        spark.read.parquet(work).groupBy("batch").count(), [(3, 2), (4, 1)]
    )


def test_file_with_old_mtime_is_streamed_after_restart(spark, work):
    log = GrowingLog(spark, f"{work}/log")
    year_ago = time.time() - 365 * 86_400
    for offset in range(2):
        log.add([Click(0, offset, 0)])
        if offset:
            os.utime(max(log.path.iterdir()), (year_ago, year_ago))
        start_landing(
            log, f"{work}/landed", f"{work}/state", AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{work}/landed").select("record_offset"), [(0,), (1,)]
    )


def test_appends_list_log_once_and_assign_contiguous_offsets(spark, work, monkeypatch):
    log = FolderLog(spark, work, COUNT_RECORD_SCHEMA)
    other_writer = FolderLog(spark, work, COUNT_RECORD_SCHEMA)
    records_df = spark.range(50, numPartitions=50).selectExpr(
        "string(id) AS record_key", "'' AS record_value"
    )
    log.append(records_df)
    other_writer.append(records_df)
    listed_paths = []
    original_matches = Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda self, pattern: listed_paths.append(self.path)
        or original_matches(self, pattern),
    )
    log.append(records_df)
    assert work not in listed_paths
    offsets = {offset for (offset,) in log.read().select("record_offset").collect()}
    assert len(offsets) == 150 and max(offsets) == 149


def test_start_offsets_are_pushed_down_to_folder_scan(spark, work):
    log = GrowingLog(spark, f"{work}/log").add(
        [
            Click(partition_id, offset, 0)
            for partition_id in range(5)
            for offset in (6, 7)
        ]
    )
    start_offsets = {0: 7, 2: 8, 3: 0}
    consumed_offsets = []
    (filters,) = re.findall(
        "PushedFilters: (.*)",
        get_query_plan(log.read().filter(is_at_or_after_offsets(start_offsets))),
    )
    assert (
        "GreaterThanOrEqual(record_offset,7)" in filters
        and "GreaterThanOrEqual(record_offset,8)" in filters
    )

    def collect_batch(batch):
        consumed_offsets.extend(
            collect_rows(batch.rows.select("partition_id", "record_offset"))
        )

    start_foreach_batch(
        log.read_stream(start_offsets), f"{work}/state", collect_batch, AVAILABLE_NOW
    ).awaitTermination()
    assert sorted(consumed_offsets) == [
        (0, 7),
        (1, 6),
        (1, 7),
        (3, 6),
        (3, 7),
        (4, 6),
        (4, 7),
    ]


def test_kafka_start_offsets_cover_every_partition(spark):
    topic = open_log(spark, "kafka://one:9092/clicks", partitions=3)
    assert json.loads(topic.options_from({1: 2**40})["startingOffsets"]) == {
        "clicks": {"0": -2, "1": 2**40, "2": -2}
    }
    assert topic.options_from({})["startingOffsets"] == "earliest"


@pytest.mark.parametrize("copies", [1, 50])
def test_replay_by_span_batch_boundaries_are_independent_of_row_count(
    spark, work, copies
):
    input_df = create_dataframe(
        spark,
        [(-1, 0), (9, 0), (10, 0), (95, 0), *[(0, 0)] * copies],
        TIMESTAMPED_SCHEMA,
    )
    batches = []
    replay = Replay.by_span(input_df, F.col("ms"), span_ms=10)

    def collect_batch(batch):
        batches.append({row.ms for row in batch.rows.collect()})

    replay.play(
        start_foreach_batch(
            replay.log.read_stream(),
            f"{work}/state",
            collect_batch,
            AS_FAST_AS_POSSIBLE,
        )
    )
    assert batches == [{-1}, {0, 9}, {10}, {95}]


@pytest.mark.parametrize(
    "options, slices", [({"min_slices": 3}, 3), ({"rows_per_slice": 30}, 9)]
)
def test_replay_delivers_all_records_in_offset_order_per_partition(
    spark, work, options, slices
):
    clicks = generate_out_of_order_clicks()
    batches = []
    replay = Replay.by_offset(
        GrowingLog(spark, f"{work}/log").add(reversed(clicks)), **options
    )

    def collect_batch(batch):
        batches.append(collect_rows(batch.rows.select("partition_id", "record_offset")))

    replay.play(
        start_foreach_batch(
            replay.log.read_stream(),
            f"{work}/state",
            collect_batch,
            AS_FAST_AS_POSSIBLE,
        )
    )
    consumed_offsets = [position for batch in batches for position in sorted(batch)]
    assert len(batches) == slices
    assert sorted(consumed_offsets, key=lambda position: position[0]) == [
        click[:2] for click in clicks
    ]


def test_workspaces_are_created_under_shared_checkpoint_dir(spark):
    first_workspace = create_workspace(spark)
    second_workspace = create_workspace(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_workspace != second_workspace
    assert (
        Path(first_workspace).parent
        == Path(second_workspace).parent
        == Path(checkpoint_dir)
    )

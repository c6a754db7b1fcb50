"""End-to-end CLI tests, from publishing records to writing the output table."""

import os
import signal
from threading import Timer

import pytest

from clicktally import cli
from clicktally.cli.commands import COMMANDS
from clicktally.cli.options import instant
from clicktally.plans.count_table import CountTable
from clicktally.plans.hourly import HourlyCounts
from clicktally.queries.catalog import all_queries
from clicktally.schemas import ARCHIVED_CLICK_SCHEMA, CLICK_SCHEMA, STORED_COUNT_SCHEMA
from clicktally.streaming.intake import start_landing
from clicktally.streaming.running import run_until_stopped
from tests.support.compare import assert_rows_equal, collect_counts
from tests.support.rows import Click, GrowingLog, create_dataframe, record


@pytest.fixture
def run(spark, work, monkeypatch):
    """Provide a CLI runner that expands ``@name`` to a path in the test directory and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.replace("@", f"{work}/").split())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_query_help_lists_names_and_purposes(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.purpose in help_text
        for name, query in all_queries().items()
    )


def test_publish_count_consume_and_export(spark, work, run):
    create_dataframe(
        spark, [("A", "ad", 1_000, "/"), ("A", "ad", 9_000, "/")], CLICK_SCHEMA
    ).write.parquet(f"{work}/outbox")
    count_command = "count --source @clicks --sink @counts --state @state --time payload --window-ms 10000 --trigger catch-up"
    for command in (
        "publish-clicks --clicks @outbox --sink @clicks",
        count_command,
        "open-windows --state @state --output @open",
        "commit-positions --state @state --commits @commits --group first",
        "take-over --state @state --commits @commits --group first",
        "reset --source @clicks --state @state --to 2020-01-01",
        "upsert --source @counts --table @table --state @consumer --trigger catch-up",
        "age-out --table @table",
        "export --table @table --output @exported",
        "count-batch --source @clicks --output @batch --time payload --window-ms 10000",
    ):
        assert run(command) == 0, command
    for output in ("open", "exported", "batch"):
        assert collect_counts(spark.read.parquet(f"{work}/{output}")) == {("A", 0): 2}
    assert spark.read.text(f"{work}/state/report").count() == 1


def test_count_log_commands(spark, work, run):
    create_dataframe(spark, [("A", 0, 5_000, 12)], STORED_COUNT_SCHEMA).write.parquet(
        f"{work}/stored"
    )
    for command in (
        "publish-counts --counts @stored --sink @log",
        "monitor --source @log --sink @copy --report @report --state @monitor --trigger catch-up",
        "alert --source @copy --output @alerts --state @alerting --trigger catch-up",
        "leaderboard --source @copy --state @ranking --trigger catch-up",
        "repair --source @copy --output @repaired --quarantine @bad",
        "compact --source @repaired --output @compacted --quarantine @bad",
        "materialize --source @compacted --name from_command_line --output @latest --quarantine @bad",
    ):
        assert run(command) == 0, command
    assert collect_counts(spark.table("from_command_line")) == {("A", 0): 12}
    assert collect_counts(spark.read.parquet(f"{work}/alerts")) == {("A", 0): 12}


def test_click_log_and_archive_commands(spark, work, run, awkward_dir):
    GrowingLog(spark, f"{work}/log").add(
        [Click(0, 0, 0), record(0, 1, 0, b'{"added":1}')]
    )
    create_dataframe(
        spark, [Click(0, 0, 0).archived()], ARCHIVED_CLICK_SCHEMA
    ).write.parquet(f"{work}/archive")
    for command in (
        "land --source @log --output @landed --state @landing --trigger catch-up",
        "ingest --source @landed --clicks @clicks --quarantine @bad --state @ingest --trigger catch-up",
        "recover --clicks @clicks --quarantine @bad",
        "count-final --source @log --output @finals --quarantine @bad2 --state @closing --trigger catch-up",
        "sessions --source @log --quarantine @bad3 --state @sessions --trigger catch-up",
        "heavy-ads --source @log --state @sketch --trigger catch-up",
        "silences --archive @archive --state @watch --trigger catch-up",
        "backfill --archive @archive --table @table --first 1970-01-01 --last 1970-01-01",
        "add-hours --archive @archive --table @hours --load-id first",
        f"query --name offset_gaps --data {awkward_dir} --output @gaps",
    ):
        assert run(command) == 0, command
    assert spark.read.parquet(f"{work}/clicks").count() == 2
    assert_rows_equal(HourlyCounts(spark, f"{work}/hours").read(), [("A", 0, 1, 0)])


def test_count_with_custom_key_logs_sends_settings_and_progress(
    spark, work, run, caplog
):
    create_dataframe(
        spark, [("A", "ad", 1, "/"), ("B", "ad", 2, "/")], CLICK_SCHEMA
    ).write.parquet(f"{work}/outbox")
    for command in (
        "publish-clicks --clicks @outbox --sink @clicks --receipts @receipts --send-no 1",
        "count --source @clicks --sink @counts --state @state --time payload --key upper(ad_id) --trigger catch-up",
        "count-batch --source @clicks --output @batch --time payload --key upper(ad_id)",
        "progress --state @state --output @progress",
    ):
        assert run(command) == 0, command
    assert_rows_equal(
        spark.read.parquet(f"{work}/counts").select("record_key"), [("AD@0",)]
    )
    assert collect_counts(spark.read.parquet(f"{work}/batch")) == {("AD", 0): 2}
    assert_rows_equal(spark.read.parquet(f"{work}/progress"), [(0, 2, 0, 0, 0, 2, 1)])
    settings = f"job=counts source={work}/clicks sinks={work}/counts,{work}/state/report state={work}/state window_ms"
    assert all(
        text in caplog.text
        for text in ("Send 1 wrote 2 records", settings, '"late": 0, "counted": 2')
    )


def test_maintenance_commands_persist_outputs(spark, work, run, capsys):
    clicks = [Click(0, 0, 0), Click(0, 1, 5_000), Click(0, 2, 0)]
    GrowingLog(spark, f"{work}/log").add(clicks)
    create_dataframe(
        spark, [click.archived() for click in clicks], ARCHIVED_CLICK_SCHEMA
    ).write.parquet(f"{work}/archive")
    for command in (
        "count --source @log --sink @counts --state @state --trigger catch-up",
        "upsert --source @counts --table @table --state @consumer --trigger catch-up",
        "correct-late --source @log --table @table",
        "superseded --table @table",
        "roll-up --source @counts --output @rollup",
        "split-late --archive @archive --output @split",
        "drop-resent --archive @archive --output @cleaned",
        "active-sellers --archive @archive --sketches @sketches --output @active",
        "commit-positions --state @state --commits @commits --group counter",
        "archive-log --source @log --commits @commits --clicks @typed --quarantine @bad --output @moved",
        "spent-files --source @log",
    ):
        assert run(command) == 0, command
    assert collect_counts(CountTable(spark, f"{work}/table").read()) == {
        ("A", 0): 2,
        ("A", 5_000): 1,
    }
    expected_counts = {
        "rollup": 3,
        "split/is_late=true": 1,
        "cleaned": 2,
        "sketches": 1,
        "active": 3,
        "typed": 3,
    }
    assert {
        name: spark.read.parquet(f"{work}/{name}").count() for name in expected_counts
    } == expected_counts
    superseded_path, log_file_path = capsys.readouterr().out.split()
    assert (
        f"{work}/table/version=0000000000" in superseded_path
        and f"{work}/log/" in log_file_path
    )


@pytest.mark.parametrize("problem", ["--source @missing", "--source @ --window-ms 0"])
def test_startup_error_returns_nonzero_exit_code(run, problem):
    assert run(f"count {problem} --sink @counts --state @state --trigger catch-up") == 1


def test_sigterm_stops_stream_gracefully(spark, work):
    query = start_landing(
        GrowingLog(spark, f"{work}/log").add([Click(0, 0, 0)]),
        f"{work}/landed",
        f"{work}/state",
    )
    original_handler = signal.getsignal(signal.SIGTERM)
    Timer(1, os.kill, (os.getpid(), signal.SIGTERM)).start()
    run_until_stopped(query)
    assert not query.isActive and query.exception() is None
    assert spark.read.parquet(f"{work}/landed").count() == 1
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_timestamps_without_offset_default_to_utc():
    assert instant("1970-01-02") == instant("1970-01-02T01:00:00+01:00") == 86_400_000

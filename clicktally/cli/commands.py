"""CLI commands. Each opens logs and tables from their paths or URIs and runs one job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.times import DAY_MS
from clicktally.operators import series, traffic
from clicktally.operators.changelog import latest_counts, read_updates
from clicktally.operators.clicks import clicks_from_archive
from clicktally.operators.log_health import drop_copies
from clicktally.operators.windows import SESSION_GAP_MS, DEFAULT_WINDOW_MS, WindowConfig
from clicktally.plans import count_log
from clicktally.plans.archiving import archive_consumed_records
from clicktally.plans.count_table import CountTable
from clicktally.plans.counting import (
    apply_late_corrections,
    count_click_log,
    split_by_lateness,
)
from clicktally.plans.hourly import HourlyCounts
from clicktally.plans.ingest import open_click_table, recover_unknown_field_records
from clicktally.plans.publishing import (
    RECEIPT_SCHEMA,
    log_send_summary,
    send_clicks,
    send_counts,
    send_with_receipts,
)
from clicktally.queries.catalog import all_queries
from clicktally.schemas import (
    ARCHIVED_CLICK_SCHEMA,
    CLICK_SCHEMA,
    COUNT_RECORD_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
)
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.logs import FolderLog, Log, open_log
from clicktally.sources.tables import write_table
from clicktally.streaming import counter, positions
from clicktally.streaming.aggregates import HeavyHitterAds
from clicktally.streaming.alerts import (
    THRESHOLD_ALERT_SCHEMA,
    InactivityMonitor,
    start_threshold_alerts,
)
from clicktally.streaming.application import start_counting, start_live_counting
from clicktally.streaming.clocked import ClickSource
from clicktally.streaming.consumers import CountMonitor, Leaderboard, start_upserts
from clicktally.streaming.intake import start_ingest, start_landing
from clicktally.streaming.running import EVERY_SECOND, run_until_stopped
from clicktally.streaming.sessions import SessionTracker
from clicktally.streaming.sinks import create_count_log_sink, create_report_sink

# Default source and sink topics on a local Kafka broker.
CLICK_TOPIC = "kafka://localhost:9092/ad-clicks"
COUNT_TOPIC = "kafka://localhost:9092/seller-click-counts"

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand named after it."""
    COMMANDS.append(function)
    return function


def _open_quarantine(spark: SparkSession, path: str | None) -> Quarantine | None:
    return Quarantine(spark, path) if path else None


def _open_click_source(
    spark: SparkSession,
    uri: str,
    quarantine: str | None,
    partitions: int | None = None,
    **options,
) -> ClickSource:
    log = open_log(spark, uri, partitions=partitions)
    return ClickSource(
        log, _open_quarantine(spark, quarantine), partitions=partitions, **options
    )


def _read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVED_CLICK_SCHEMA).parquet(archive)


def _read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSET_COMMIT_SCHEMA).parquet(path)


def _open_count_log(spark: SparkSession, uri: str) -> Log:
    return open_log(spark, uri, COUNT_RECORD_SCHEMA)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=100)


@command
def count(
    spark,
    state,
    source=CLICK_TOPIC,
    sink=COUNT_TOPIC,
    report=None,
    quarantine=None,
    window_ms=DEFAULT_WINDOW_MS,
    advance_ms=None,
    grace_ms=0,
    lateness="strict",
    time="record",
    key=None,
    distinct=False,
    partitions=None,
    trigger=EVERY_SECOND,
):
    """Count a click stream per seller and window and publish every update. Reports go to STATE/report by default."""
    queries = start_counting(
        _open_click_source(
            spark,
            source,
            quarantine,
            partitions,
            time=time,
            key=F.expr(key) if key else None,
        ),
        state,
        [
            create_count_log_sink(_open_count_log(spark, sink)),
            create_report_sink(report or f"{state}/report"),
        ],
        WindowConfig(window_ms, advance_ms, grace_ms),
        lateness=lateness,
        distinct=distinct,
        trigger=trigger,
    )
    run_until_stopped(*queries)


@command
def count_batch(
    spark,
    source,
    output,
    quarantine=None,
    window_ms=DEFAULT_WINDOW_MS,
    grace_ms=0,
    lateness="strict",
    time="record",
    key=None,
):
    """Compute window counts for an entire click log and write them to a Parquet table."""
    count_click_log(
        open_log(spark, source),
        output,
        windows=WindowConfig(window_ms, grace_ms=grace_ms),
        lateness=lateness,
        time=time,
        key=F.expr(key) if key else None,
        quarantine=_open_quarantine(spark, quarantine),
    )


@command
def reset(spark, state, source=CLICK_TOPIC, to=None):
    """Reset a stopped counter's state and starting offsets."""
    positions.reset(open_log(spark, source), state, to)


@command
def take_over(spark, state, commits, group):
    """Reset a stopped counter to start from another consumer group's committed offsets."""
    positions.take_over(_read_commits(spark, commits), group, state)


@command
def commit_positions(spark, state, commits, group):
    """Append the counter's current offsets to a table of committed offsets."""
    positions.commit_positions(spark, state, group, commits)


@command
def open_windows(spark, state, output=None):
    """Show or write a strict counter's open windows."""
    _write_or_show(counter.open_windows(spark, state), output)


@command
def progress(spark, state, output=None):
    """Show or write a strict counter's micro-batch metrics, newest first."""
    _write_or_show(counter.read_progress(spark, state).orderBy(F.desc("batch")), output)


@command
def live(
    spark,
    clicks,
    table,
    state,
    source=CLICK_TOPIC,
    sink=COUNT_TOPIC,
    window_ms=DEFAULT_WINDOW_MS,
):
    """Run the publisher, counter and consumer concurrently: from CLICKS through SOURCE and SINK into TABLE."""
    clicks_df = FolderLog(spark, clicks, CLICK_SCHEMA).read_stream()
    logs = open_log(spark, source).create(), _open_count_log(spark, sink).create()
    run_until_stopped(
        *start_live_counting(
            clicks_df, *logs, CountTable(spark, table), state, WindowConfig(window_ms)
        )
    )


@command
def count_final(
    spark,
    output,
    state,
    source=CLICK_TOPIC,
    quarantine=None,
    window_ms=DEFAULT_WINDOW_MS,
    trigger=EVERY_SECOND,
):
    """Append each window's final per-partition count to a table once, when the window closes."""
    sinks = [BatchTable(spark, output, counter.PARTITION_COUNT_SCHEMA).append]
    job = counter.FinalCounter(
        _open_click_source(spark, source, quarantine),
        state,
        sinks,
        WindowConfig(window_ms),
    )
    run_until_stopped(job.start(trigger))


@command
def sessions(
    spark,
    state,
    source=CLICK_TOPIC,
    quarantine=None,
    gap_ms=SESSION_GAP_MS,
    output=None,
    trigger=EVERY_SECOND,
):
    """Maintain a table of seller sessions; show or write it on shutdown."""
    tracker = SessionTracker(
        _open_click_source(spark, source, quarantine), state, gap_ms
    )
    run_until_stopped(tracker.start(trigger))
    _write_or_show(tracker.sessions(), output)


@command
def heavy_ads(spark, state, source=CLICK_TOPIC, output=None, trigger=EVERY_SECOND):
    """Track the most clicked ads; show or write them on shutdown."""
    job = HeavyHitterAds(spark, state)
    run_until_stopped(job.start(open_log(spark, source), trigger))
    _write_or_show(job.read(), output)


@command
def leaderboard(
    spark, state, source=COUNT_TOPIC, unescaped=False, output=None, trigger=EVERY_SECOND
):
    """Track the top 20 sellers in a count log; show or write them on shutdown."""
    job = Leaderboard(spark, state)
    run_until_stopped(
        job.start(_open_count_log(spark, source), trigger, escaped=not unescaped)
    )
    _write_or_show(job.read(), output)


@command
def silences(spark, archive, state, output=None, trigger=EVERY_SECOND):
    """Monitor a growing archive for inactive sellers; show or write the inactivity periods on shutdown."""
    job = InactivityMonitor(spark, state)
    archive_df = FolderLog(spark, archive, ARCHIVED_CLICK_SCHEMA).read_stream()
    run_until_stopped(job.start(clicks_from_archive(archive_df), trigger))
    _write_or_show(job.silences(), output)


@command
def publish_clicks(spark, clicks, sink=CLICK_TOPIC, receipts=None, send_no=None):
    """Publish typed clicks as JSON records keyed by seller. For a folder log, also report what was written."""
    clicks_df = spark.read.parquet(clicks)
    log = open_log(spark, sink)
    if (receipts is None) != (send_no is None):
        raise ValueError("--receipts and --send-no go together")
    if receipts:
        send_with_receipts(
            clicks_df, log, BatchTable(spark, receipts, RECEIPT_SCHEMA), send_no
        )
    elif (written_records := send_clicks(clicks_df, log)) is not None:
        log_send_summary(written_records)


@command
def publish_counts(spark, counts, sink=COUNT_TOPIC):
    """Publish window counts as keyed JSON records."""
    send_counts(
        spark.read.parquet(counts).withColumnRenamed("click_count", "count"),
        _open_count_log(spark, sink),
    )


@command
def land(spark, output, state, source=CLICK_TOPIC, trigger=EVERY_SECOND):
    """Copy a raw click log into a landing folder."""
    run_until_stopped(start_landing(open_log(spark, source), output, state, trigger))


@command
def ingest(
    spark, clicks, state, source=CLICK_TOPIC, quarantine=None, trigger=EVERY_SECOND
):
    """Validate raw click records and load them into a typed table. Without a quarantine, a bad record fails the job."""
    log = open_log(spark, source)
    table = open_click_table(spark, clicks)
    run_until_stopped(
        start_ingest(log, table, state, _open_quarantine(spark, quarantine), trigger)
    )


@command
def recover(spark, quarantine, clicks):
    """Move records quarantined only because of unknown fields into the typed click table."""
    recover_unknown_field_records(
        Quarantine(spark, quarantine), open_click_table(spark, clicks)
    )


@command
def archive_log(spark, source, commits, clicks, quarantine, output=None):
    """Archive folder log records read by all consumers into the typed table CLICKS; show or write the totals."""
    outputs = open_click_table(spark, clicks), Quarantine(spark, quarantine)
    _write_or_show(
        archive_consumed_records(
            FolderLog(spark, source), _read_commits(spark, commits), *outputs
        ),
        output,
    )


@command
def spent_files(spark, source):
    """List the fully archived files of a folder log. These are safe to delete."""
    for file in FolderLog(spark, source).spent_files().toLocalIterator():
        print(file.path)


@command
def materialize(spark, name, output, quarantine, source=COUNT_TOPIC, unescaped=False):
    """Materialize the latest count for each window in a count log as a catalog table."""
    quarantine_table = Quarantine(spark, quarantine, COUNT_RECORD_SCHEMA)
    count_log.materialize_counts(
        _open_count_log(spark, source),
        name,
        output,
        quarantine_table,
        escaped=not unescaped,
    )


@command
def compact(spark, source, output, quarantine, unescaped=False):
    """Write a compacted copy of a count log, keeping only the latest update for each window."""
    quarantine_table = Quarantine(spark, quarantine, COUNT_RECORD_SCHEMA)
    count_log.compact(
        _open_count_log(spark, source), output, quarantine_table, escaped=not unescaped
    )


@command
def repair(spark, source, output, quarantine):
    """Copy a legacy count log, escaping its seller IDs."""
    count_log.repair(
        _open_count_log(spark, source),
        output,
        Quarantine(spark, quarantine, COUNT_RECORD_SCHEMA),
    )


@command
def monitor(
    spark,
    sink,
    report,
    state,
    source=COUNT_TOPIC,
    unescaped=False,
    trigger=EVERY_SECOND,
):
    """Forward a count log unchanged, reporting every update and recording metrics."""
    logs = _open_count_log(spark, source), _open_count_log(spark, sink)
    run_until_stopped(
        CountMonitor(spark, state).start(*logs, report, trigger, escaped=not unescaped)
    )


@command
def alert(
    spark,
    output,
    state,
    source=COUNT_TOPIC,
    threshold=10,
    unescaped=False,
    trigger=EVERY_SECOND,
):
    """Append an alert when a window's published count first reaches a threshold."""
    updates_df = read_updates(
        _open_count_log(spark, source).read_stream(), escaped=not unescaped
    )
    sinks = [BatchTable(spark, output, THRESHOLD_ALERT_SCHEMA).append]
    run_until_stopped(
        start_threshold_alerts(updates_df, state, sinks, threshold, trigger)
    )


@command
def upsert(
    spark, table, state, source=COUNT_TOPIC, unescaped=False, trigger=EVERY_SECOND
):
    """Continuously upsert updates from a count log into a count table."""
    log = _open_count_log(spark, source)
    target = CountTable(spark, table)
    run_until_stopped(start_upserts(log, target, state, trigger, escaped=not unescaped))


@command
def backfill(spark, archive, table, first=None, last=None, window_ms=DEFAULT_WINDOW_MS):
    """Backfill a date range of a count table from the archive, including late clicks."""
    CountTable(spark, table).backfill(
        _read_archive(spark, archive), first, last, WindowConfig(window_ms)
    )


@command
def age_out(spark, table, keep_ms=DAY_MS):
    """Roll up the old windows of a count table into hourly counts."""
    CountTable(spark, table).age_out(keep_ms)


@command
def superseded(spark, table):
    """List the folders of a count table that contain only superseded rows. These are safe to delete."""
    for path in CountTable(spark, table).superseded():
        print(path)


@command
def correct_late(
    spark, source, table, quarantine=None, window_ms=DEFAULT_WINDOW_MS, grace_ms=0
):
    """Scan an entire log for late clicks dropped by a strict counter and add them to its count table."""
    windows = WindowConfig(window_ms, grace_ms=grace_ms)
    quarantine_table = _open_quarantine(spark, quarantine)
    apply_late_corrections(
        open_log(spark, source),
        CountTable(spark, table),
        windows=windows,
        quarantine=quarantine_table,
    )


@command
def split_late(spark, archive, output, window_ms=DEFAULT_WINDOW_MS, grace_ms=0):
    """Split an archive into on-time and late clicks and write them separately."""
    split_by_lateness(
        clicks_from_archive(_read_archive(spark, archive)),
        output,
        WindowConfig(window_ms, grace_ms=grace_ms),
    )


@command
def drop_resent(spark, archive, output):
    """Write a deduplicated copy of an archive, dropping resent and redelivered clicks."""
    write_table(drop_copies(_read_archive(spark, archive)), output)


@command
def roll_up(spark, output, source=COUNT_TOPIC, unescaped=False):
    """Write minute, hour and day rollups of the latest counts in a count log."""
    updates_df = read_updates(
        _open_count_log(spark, source).read(), escaped=not unescaped
    )
    write_table(series.roll_up(latest_counts(updates_df)), output, split_by="grain")


@command
def active_sellers(spark, archive, sketches, output=None):
    """Store hourly sketches of distinct sellers; show or write the estimates per hour, day and week."""
    sketches_df = traffic.hourly_seller_sketches(
        clicks_from_archive(_read_archive(spark, archive))
    )
    _write_or_show(
        traffic.estimate_active_sellers(write_table(sketches_df, sketches)), output
    )


@command
def export(spark, table, output=None):
    """Show the current rows of a count table, or write them as plain Parquet."""
    _write_or_show(CountTable(spark, table).read(), output)


@command
def add_hours(spark, archive, table, load_id):
    """Apply an incremental load of archived clicks to a table of hourly counts."""
    HourlyCounts(spark, table).apply(_read_archive(spark, archive), load_id)


@command
def query(spark, name, data, output=None):
    """Run a predefined query over a folder of click tables, and show or write its result."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name].run(spark, data), output)

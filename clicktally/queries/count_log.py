"""Queries that consume and maintain the count log of a legacy producer that did not escape seller IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.changelog import (
    decode_updates,
    compute_deltas,
    latest_counts,
    read_updates,
    reconcile,
)
from clicktally.operators.decode import filter_valid
from clicktally.operators.lookups import lookup_as_of
from clicktally.operators.series import roll_up
from clicktally.plans.count_log import compact, materialize_counts, repair
from clicktally.queries.sql_views import (
    UPDATES_CTE,
    count_json_sql,
    floor_to_multiple_sql,
)
from clicktally.schemas import COUNT_RECORD_SCHEMA, POSITION_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.tables import write_table
from clicktally.sources.workspace import materialize, create_workspace


def _load_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_updates(Dataset(spark, data_dir).count_log().read(), escaped=False)


def _create_outputs(spark: SparkSession) -> tuple[str, Quarantine]:
    work_dir = create_workspace(spark)
    return f"{work_dir}/output", Quarantine(
        spark, f"{work_dir}/quarantine", COUNT_RECORD_SCHEMA
    )


def materialized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest count per seller and window as the catalog table ``seller_click_counts``."""
    source = Dataset(spark, data_dir).count_log()
    return materialize_counts(
        source, "seller_click_counts", *_create_outputs(spark), escaped=False
    )


MATERIALIZED_COUNTS_SQL = (
    f"WITH {UPDATES_CTE} SELECT seller_id, count, window_start, window_end FROM latest"
)


def compact_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the count log to the latest update per window and return the result."""
    compacted = compact(
        Dataset(spark, data_dir).count_log(), *_create_outputs(spark), escaped=False
    )
    return compacted.select(
        *POSITION_SCHEMA.names, "record_key", "record_value", "superseded"
    )


COMPACT_COUNT_LOG_SQL = f"""WITH {UPDATES_CTE}
SELECT partition_id, record_offset, record_key, record_value, superseded FROM latest"""


def repair_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the count log as valid JSON and classify each record as clean, repaired or invalid."""
    output, quarantine = _create_outputs(spark)
    repaired = repair(Dataset(spark, data_dir).count_log(), output, quarantine)
    invalid = quarantine.read().select(
        *POSITION_SCHEMA.names, F.lit("invalid").alias("status")
    )
    return repaired.select(
        *POSITION_SCHEMA.names, "status", "record_value"
    ).unionByName(invalid, allowMissingColumns=True)


REPAIR_COUNT_RECORDS_SQL = f"""WITH {UPDATES_CTE}
SELECT partition_id, record_offset,
       CASE WHEN escaped IS NULL THEN 'invalid' WHEN escaped = r.record_value THEN 'clean' ELSE 'repaired'
       END AS status,
       escaped AS record_value
FROM count_records r
LEFT JOIN (SELECT partition_id, record_offset, {count_json_sql()} AS escaped FROM updates)
USING (partition_id, record_offset)"""


def changelog_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert running counts to additive deltas, flagging repeated and decreasing counts."""
    return compute_deltas(_load_count_updates(spark, data_dir))


CHANGELOG_DELTAS_SQL = f"""WITH {UPDATES_CTE}
SELECT partition_id, record_offset, seller_id, window_start, count, count - coalesce(previous, 0) AS delta,
       CASE WHEN previous IS NULL THEN 'first' WHEN delta > 0 THEN 'rise' WHEN delta = 0 THEN 'repeat' ELSE 'fall'
       END AS kind
FROM (
    SELECT *, lag(count) OVER (PARTITION BY seller_id, window_start ORDER BY partition_id, record_offset) AS previous
    FROM updates
)"""


def reconcile_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where the stored counts and the count log differ, within their overlapping time range."""
    return reconcile(
        Dataset(spark, data_dir).stored_counts(),
        materialize(latest_counts(_load_count_updates(spark, data_dir))),
    )


RECONCILE_STORED_COUNTS_SQL = f"""WITH {UPDATES_CTE}
SELECT seller_id, window_start, click_count AS stored_count, count AS log_count,
       CASE WHEN click_count IS NULL THEN 'not_stored' WHEN count IS NULL THEN 'not_logged' ELSE 'different'
       END AS status
FROM stored_counts FULL JOIN latest USING (seller_id, window_start)
WHERE click_count IS DISTINCT FROM count
  AND window_start BETWEEN (SELECT min(window_start) FROM updates) AND (SELECT max(window_start) FROM stored_counts)"""


def rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the latest window counts up to minutes, hours and days in a table partitioned by grain."""
    rolled_up = roll_up(latest_counts(_load_count_updates(spark, data_dir)))
    return write_table(rolled_up, f"{create_workspace(spark)}/rollup", split_by="grain")


ROLLUP_COUNTS_SQL = f"""WITH {UPDATES_CTE}
SELECT grain, seller_id, window_start // length_ms * length_ms AS period_start,
       CAST(sum(count) AS BIGINT) AS total, count(*) AS windows, max(count) AS peak_count
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS length_ms FROM latest
)
GROUP BY ALL"""


def lookup_count_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window count as of each lookup's request time, along with the window's final count."""
    dataset = Dataset(spark, data_dir)
    return lookup_as_of(
        dataset.count_lookups(),
        filter_valid(decode_updates(dataset.count_log().read(), escaped=False)),
    )


LOOKUP_COUNT_AS_OF_SQL = f"""WITH {UPDATES_CTE}
SELECT lookup_id, l.window_start,
       coalesce(last(count ORDER BY partition_id, record_offset) FILTER (record_ts <= asked_ts), 0) AS seen_count,
       coalesce(last(count ORDER BY partition_id, record_offset), 0) AS final_count
FROM (SELECT *, {floor_to_multiple_sql("to_ms", 5000)} AS window_start FROM count_lookups) l
LEFT JOIN updates USING (seller_id, window_start) GROUP BY ALL"""

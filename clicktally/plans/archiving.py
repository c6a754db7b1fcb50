"""Retention for the raw click log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.actions import run_concurrently
from clicktally.functions.times import utc_date
from clicktally.operators.decode import filter_valid, decode_records, rejected
from clicktally.operators.offsets import min_committed_offsets
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.logs import FolderLog, fetch_offsets
from clicktally.sources.workspace import materialize


def archive_consumed_records(
    log: FolderLog, commits: DataFrame, archive: BatchTable, quarantine: Quarantine
) -> DataFrame:
    """Move records consumed by all consumer groups out of ``log``: valid clicks to ``archive``, the rest to ``quarantine``.

    The archive is partitioned by UTC ``record_date``. The job is idempotent: rerunning it, even after a failure at
    any point, neither loses nor duplicates records. Returns, for each partition, the ``cut_offset`` below which
    records were removed, the current row counts of the three outputs, and the log's ``first_kept_offset``.
    """

    def write_batch(records: DataFrame, batch_label: str) -> None:
        record_date = utc_date("record_ms").alias("record_date")
        run_concurrently(
            log.spark,
            lambda: archive.append(
                filter_valid(decode_records(records)), batch_label, split_by=record_date
            ),
            lambda: quarantine.add(
                rejected(decode_records(records, fields=())), batch_label
            ),
        )

    cutoff_offsets = materialize(min_committed_offsets(commits))
    log.trim(fetch_offsets(cutoff_offsets), write_batch)

    outputs = {
        "archived": archive.read(),
        "quarantined": quarantine.read(),
        "kept": log.read(),
    }
    archived, quarantined, retained = (
        df.select("partition_id", "record_offset", F.lit(name).alias("place"))
        for name, df in outputs.items()
    )
    row_counts = [F.count_if(F.col("place") == name).alias(name) for name in outputs]
    first_retained_offset = F.min(
        F.when(F.col("place") == "kept", F.col("record_offset"))
    ).alias("first_kept_offset")
    return (
        archived.union(quarantined)
        .union(retained)
        .groupBy("partition_id")
        .agg(*row_counts, first_retained_offset)
        .join(
            cutoff_offsets.withColumnRenamed("next_offset", "cut_offset"),
            "partition_id",
            "left",
        )
        .select("partition_id", "cut_offset", *outputs, "first_kept_offset")
    )

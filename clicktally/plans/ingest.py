"""Jobs that ingest raw click records into a typed click table and recover quarantined records."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.actions import run_concurrently
from clicktally.operators.decode import (
    filter_valid,
    decode_records,
    rejected,
    require_valid,
)
from clicktally.schemas import DECODED_CLICK_SCHEMA, POSITION_SCHEMA
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.workspace import materialize

_RECOVERY_LABEL_PREFIX = "recovered-"


def open_click_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the typed click table at ``path``."""
    return BatchTable(spark, path, DECODED_CLICK_SCHEMA)


def ingest(
    records: DataFrame,
    click_table: BatchTable,
    label: str,
    quarantine: Quarantine | None = None,
) -> None:
    """Validate a batch of raw records and append the valid ones to ``click_table``. Idempotent per ``label``.

    Without a ``quarantine``, any invalid record raises ``BadRecordError`` and nothing is written. Invalid records
    are detected in a separate, lightweight pass, which is cheaper than caching every decoded field.
    """
    validated = decode_records(records, fields=())
    write_actions = [
        lambda: click_table.append(filter_valid(decode_records(records)), label)
    ]
    if quarantine is None:
        require_valid(validated)
    else:
        write_actions.append(lambda: quarantine.add(rejected(validated), label))
    run_concurrently(records.sparkSession, *write_actions)


def recover_unknown_field_records(
    quarantine: Quarantine, click_table: BatchTable
) -> DataFrame:
    """Move records rejected only for unknown fields from ``quarantine`` to ``click_table`` and return them.

    Clicks are appended before their records are released from quarantine. If the job fails between the two
    steps, the next run finds them in the earlier recovery batches and releases them without appending duplicates.
    """
    quarantined = (
        quarantine.read().filter(F.col("reason") == "unknown_field").drop("reason")
    )
    recovered = materialize(
        filter_valid(decode_records(quarantined, ignore_unknown_fields=True)).select(
            *DECODED_CLICK_SCHEMA.names
        )
    )
    if not recovered.isEmpty():
        label = _RECOVERY_LABEL_PREFIX + uuid4().hex
        click_table.append(
            recovered.join(
                click_table.read(_RECOVERY_LABEL_PREFIX),
                POSITION_SCHEMA.names,
                "left_anti",
            ),
            label,
        )
        quarantine.release(recovered, label)
    return recovered

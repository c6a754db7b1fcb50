"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels.parquet`` and
``benchmark.parquet``. Every stage except the last filters ``docs`` and preserves all columns, regardless of their
names. Null text is treated as empty, rows with a null ``doc_id`` are dropped, and empty input yields empty output.
Long texts are evaluated without truncation, and ties are broken by the lowest ID. Duplicate rows are kept or dropped
together, except that exact deduplication keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.corpus import read_table, releasing_shuffles, hint_shuffle_join
from clicktally.llm.decontamination import find_contamination
from clicktally.llm.exact_dedup import drop_exact_duplicates
from clicktally.llm.near_dedup import find_near_duplicates
from clicktally.llm.packing import pack_documents
from clicktally.llm.toxicity import fit_toxicity, held_out
from clicktally.session import build_session
from clicktally.sources.folders import Folder
from clicktally.sources.workspace import create_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity probability below 0.5. Holds out 20% of the labels for evaluation."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(F.col("doc_id").isNotNull() & (model.score() < 0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest ID per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are all kept."""
    return _join_on_doc_id(docs, find_near_duplicates(docs).filter("kept"), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return _join_on_doc_id(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")),
        "left_anti",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    chunks = pack_documents(docs)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _join_on_doc_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    ids = hint_shuffle_join(lookup_df.select(F.col("doc_id").alias("listed_id")))
    return docs.filter(docs["doc_id"].isNotNull()).join(
        ids, docs["doc_id"] == ids["listed_id"], how
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet``, with each stage reading the previous stage's Parquet output.

    Each table is published atomically to a numbered directory under ``output``, and a rerun skips completed stages.
    Without ``output``, the tables are written to the shared workspace and kept until the application exits.
    """
    output_dir = Folder(spark, output or create_workspace(spark))
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = output_dir / f"{stage_number}_{name}"
        if not stage_dir.exists():
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                stage_dir.publish(result.write.parquet)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets each stage's table; reuse it to resume",
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)

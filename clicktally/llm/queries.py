"""Predefined queries that run the operators with production settings on a directory of text tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.corpus import read_table, normalize_whitespace, select_texts
from clicktally.llm.decontamination import find_contamination
from clicktally.llm.exact_dedup import find_exact_duplicates
from clicktally.llm.html_text import extract_main_text
from clicktally.llm.line_dedup import remove_boilerplate
from clicktally.llm.near_dedup import find_near_duplicates
from clicktally.llm.packing import pack_documents
from clicktally.llm.secret_scan import PATTERNS, find_secrets
from clicktally.llm.substring_dedup import remove_repeated_passages
from clicktally.llm.toxicity import fit_toxicity, held_out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its location."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes per document, with a digest of the remaining words."""
    digest = F.sha2(F.trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-duplicate group of each document."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM contents WINDOW same AS (PARTITION BY content)
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines),
judged AS (SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed FROM keyed)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT removed), '') AS text,
       count(*) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM judged GROUP BY doc_id
"""


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    segments = pack_documents(read_table(spark, data_dir, "documents"))
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = select_texts(docs).select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

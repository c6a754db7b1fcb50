"""Cross-site line deduplication using only built-in DataFrame functions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.columns import evaluate_once
from clicktally.llm.corpus import hint_shuffle_join, stored, text_or_empty
from clicktally.llm.salting import explode_salts, salt, collect_salts

_WHITE_SPACE = " \t\v\f\r"

# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5, precision: int = 10
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct values of ``site_col`` from every document.

    Counting sites rather than occurrences preserves lines repeated within one large site. Lines are split on ``\\n``,
    trimmed, and compared by a 128-bit hash. Each HyperLogLog sketch has ``2 ** precision`` registers.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed``. Blank lines are
    never removed, and empty or null text counts as one blank line. Null sites are not counted, but their documents
    are still cleaned. Duplicate rows get the same result, and there is no limit on lines per document.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        F.col(site_col).cast("string").alias("site"),
    )
    input_df = input_df.filter(F.col("doc_id").isNotNull()).withColumn(
        "version", F.xxhash64("text")
    )
    lines = stored(_hash_lines(input_df))
    removals = (
        lines.join(
            hint_shuffle_join(
                explode_salts(_find_common_lines(lines, min_sites, precision))
            ),
            ["line", "salt"],
            "left_semi",
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("removed"))
    )
    split_docs = input_df.join(
        hint_shuffle_join(removals), ["doc_id", "version"], "left"
    ).select(
        "doc_id",
        evaluate_once(
            lines=F.split("text", "\n"), removed=F.coalesce("removed", F.array())
        ),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    return split_docs.select(
        "doc_id",
        F.array_join(
            F.transform(retained_positions, lambda position: F.get("lines", position)),
            "\n",
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id",
        "version",
        "site",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.filter(trimmed != "").withColumns(
        {"line": F.unhex(F.md5(trimmed)), "salt": salt("doc_id", "position")}
    )


def _find_common_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    """Return the hashes and salts of lines that occur on at least ``min_sites`` sites.

    Each task emits one HyperLogLog sketch per line, so a line on millions of sites costs no more than any other.
    Only lines whose estimate is near the threshold are counted exactly, and those have few sites.
    """
    error_margin = 1 + _ERROR_MARGIN_SIGMAS * min_sites * 1.04 / math.sqrt(2**precision)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    approx_counts = lines.groupBy("line").agg(estimate.alias("sites"), collect_salts())
    approx_counts = stored(
        approx_counts.filter(F.col("sites") >= min_sites - error_margin)
    )
    above_margin = F.col("sites") >= min_sites + error_margin
    exact_counts = (
        lines.join(
            hint_shuffle_join(explode_salts(approx_counts.filter(~above_margin))),
            ["line", "salt"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), collect_salts())
    )
    return (
        approx_counts.filter(above_margin)
        .unionByName(exact_counts.filter(F.col("sites") >= min_sites))
        .drop("sites")
    )

"""Tests for the corpus pipeline. The documents added to the sample here are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from clicktally.llm.corpus import read_table, stored
from tests.llm import by_hand
from tests.llm.by_hand import documents, replace_random_words, generate_words


def test_each_stage_removes_expected_documents_from_previous_output(spark, text_dir):
    benchmark_text = read_table(spark, text_dir, "benchmark").first().text
    clean_words = generate_words(1, 200)
    long_text = " ".join(generate_words(2, 100_000))
    extra_texts = {
        -1: " ".join(clean_words),
        -2: " ".join([*clean_words, *["stupid idiot moron loser"] * 3]),
        -3: long_text,
        10**6: "\n".join(clean_words),
        10**6 + 1: " ".join(replace_random_words(clean_words, 2, 1)),
        10**6 + 2: " ".join([*generate_words(3, 50), benchmark_text]),
        10**6 + 3: None,
        10**6 + 4: "",
    }
    edge_cases_df = documents(
        spark, [*extra_texts.items(), (-3, long_text), (None, "no id")]
    )
    docs_df = read_table(spark, text_dir, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    texts = dict(docs_df.select("doc_id", "text").collect())
    removed_by_stage = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = stored(stage(spark, docs_df, text_dir))
        assert (
            filtered_df.columns == docs_df.columns
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        previous_texts, texts, docs_df = (
            texts,
            dict(filtered_df.select("doc_id", "text").collect()),
            filtered_df,
        )
        removed_by_stage[name] = (
            extra_texts.keys() & previous_texts.keys() - texts.keys()
        )
        if name == "near_dedup":
            assert texts.keys() == {
                component_id
                for _, component_id in by_hand.near_duplicate_groups(
                    previous_texts
                ).values()
            }
    assert removed_by_stage == {
        "toxicity": {-2},
        "exact_dedup": {10**6, 10**6 + 4},
        "near_dedup": {10**6 + 1},
        "decontamination": {10**6 + 2},
    }
    first_pieces = (
        pack(spark, docs_df, text_dir)
        .filter(F.col("piece") == 0)
        .select("doc_id")
        .collect()
    )
    assert sorted(doc_id for (doc_id,) in first_pieces) == sorted(texts)


def test_failed_run_resumes_after_last_completed_stage(
    spark, text_dir, sample_texts, work, monkeypatch
):
    def patch_stages(*conditions: str) -> None:
        stages = [
            (
                "filter",
                lambda spark, df, input_dir, condition=condition: df.filter(condition),
            )
            for condition in conditions
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    patch_stages("length(text) > 100", "assert_true(length(text) < 900) IS NULL")
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, text_dir, work)
    patch_stages("false", "length(text) < 900")
    expected = sum(100 < len(text or "") < 900 for text in sample_texts.values())
    assert corpus_pipeline.run(spark, text_dir, work).count() == expected > 0


def test_empty_tables_produce_empty_output(spark, text_dir, work):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{text_dir}/{name}.parquet").slice(0, 0),
            f"{work}/{name}.parquet",
        )
    assert corpus_pipeline.run(spark, work).isEmpty()

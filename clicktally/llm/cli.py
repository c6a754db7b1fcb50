"""CLI for the text operators. Each command reads Parquet tables and writes one operator's result to a new folder."""

import argparse
from collections.abc import Sequence

from clicktally.cli import add_commands, run_command
from clicktally.llm import chat, secret_scan
from clicktally.llm.corpus import select_texts
from clicktally.llm.decontamination import find_contamination
from clicktally.llm.exact_dedup import drop_exact_duplicates
from clicktally.llm.html_text import extract_main_text
from clicktally.llm.line_dedup import remove_boilerplate
from clicktally.llm.minhash import MinHash
from clicktally.llm.near_dedup import find_near_duplicates
from clicktally.llm.packing import assemble_sequences, pack_documents
from clicktally.llm.substring_dedup import remove_repeated_passages
from clicktally.llm.toxicity import fit_toxicity

OPTIONS = {
    "benchmark": {"metavar": "TABLE", "help": "test items: item_id, text"},
    "docs": {"metavar": "TABLE", "help": "documents: doc_id, text"},
    "labels": {
        "metavar": "TABLE",
        "help": "labels of some of the documents: doc_id, toxic",
    },
    "min_sites": {
        "type": int,
        "metavar": "N",
        "help": "sites that make a line boilerplate (default: %(default)s)",
    },
    "output": {"metavar": "FOLDER", "help": "new folder for the result"},
    "pages": {"metavar": "TABLE", "help": "web pages: page_id, url, html"},
    "percent": {
        "type": int,
        "metavar": "N",
        "help": "least similarity of near duplicates (default: %(default)s)",
    },
    "ranks": {
        "metavar": "FILE",
        "help": ".tiktoken vocabulary (default: one in TOKENIZER_DIR)",
    },
    "site": {
        "metavar": "COLUMN",
        "help": "column that names a document's site (default: %(default)s)",
    },
    "tokenizer": {
        "metavar": "FILE",
        "help": "tokenizers JSON file (default: one in TOKENIZER_DIR)",
    },
    "tokens": {
        "type": int,
        "metavar": "N",
        "help": "length of a training example (default: %(default)s)",
    },
    "turns": {"metavar": "TABLE", "help": "conversations: conv_id, turn, role, text"},
    "words": {
        "type": int,
        "metavar": "N",
        "help": "least length of a repeated passage (default: %(default)s)",
    },
}


def extract(spark, pages, output):
    """Extract the main text of each web page."""
    extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def drop_copies(spark, docs, output):
    """Deduplicate documents whose texts are identical after whitespace normalization."""
    drop_exact_duplicates(spark.read.parquet(docs)).write.parquet(output)


def group_similar(spark, docs, output, percent=MinHash.percent):
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    find_near_duplicates(
        spark.read.parquet(docs), MinHash(percent=percent)
    ).write.parquet(output)


def cut_passages(spark, docs, output, words=50):
    """Remove passages that already appear in an earlier document."""
    remove_repeated_passages(spark.read.parquet(docs), words).write.parquet(output)


def cut_boilerplate(spark, docs, output, site="source", min_sites=5):
    """Remove boilerplate lines shared by many sites."""
    remove_boilerplate(spark.read.parquet(docs), site, min_sites).write.parquet(output)


def find_leaks(spark, docs, benchmark, output):
    """Detect benchmark contamination and report the document, test item and position of each match."""
    find_contamination(
        spark.read.parquet(docs), spark.read.parquet(benchmark)
    ).write.parquet(output)


def score_toxicity(spark, docs, labels, output):
    """Train a toxicity model on the labelled documents and score every document from 0 to 1."""
    texts = select_texts(spark.read.parquet(docs))
    model = fit_toxicity(texts, spark.read.parquet(labels))
    texts.select("doc_id", model.score().alias("score")).write.parquet(output)


def find_secrets(spark, docs, output, ranks=None):
    """Scan each text for credentials and write their positions and the redacted text."""
    secret_scan.find_secrets(spark.read.parquet(docs), ranks).write.parquet(output)


def format_chats(spark, turns, output, tokens=chat.TokenBudget.tokens, tokenizer=None):
    """Format conversations as windows of complete turns with a loss mask."""
    chat.format_chats(
        spark.read.parquet(turns), chat.TokenBudget(tokens), tokenizer
    ).write.parquet(output)


def pack(spark, docs, output, tokens=2048, tokenizer=None):
    """Tokenize all documents and pack the token ids into training sequences."""
    assemble_sequences(
        pack_documents(spark.read.parquet(docs), tokenizer, tokens)
    ).write.parquet(output)


COMMANDS = [
    extract,
    drop_copies,
    group_similar,
    cut_passages,
    cut_boilerplate,
    find_leaks,
    score_toxicity,
    find_secrets,
    format_chats,
    pack,
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="clicktally.llm", description="Prepare text for training language models."
    )
    add_commands(parser, COMMANDS, OPTIONS)
    return run_command(parser.parse_args(argv))

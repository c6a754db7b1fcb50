"""Credential detection using regex patterns and a token-efficiency test for random strings.

A BPE vocabulary has long tokens for sequences that are common in text and code, and none for random strings. Random
strings therefore average one or two characters per token, while words and identifiers average three or more.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from clicktally.llm.arrays import Batches, iter_chunks
from clicktally.llm.corpus import select_texts
from clicktally.llm.tokens import build_rank_encoder, read_ranks, tokenizer_file

# Maps each kind to its regex, whose capture group is the secret, and the minimum length of that secret.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = [*PATTERNS, "random"]
_MATCHERS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in PATTERNS.items()
}

# Strings that look random but are not secrets: MD5 and SHA digests, integrity attributes, UUIDs and ULIDs.
_KNOWN_NON_SECRET = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha256|sha384|sha512)-.*"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})",
    re.IGNORECASE,
)
# One part of an identifier, path, date or number: a word in lower, upper or camel case, with optional trailing digits.
_NAME_PART = re.compile(
    r"(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+|[0-9]++T[0-9]++Z?"
)
_NAME_SEPARATOR = re.compile(r"[-_/+=]")
# Shorter runs of random letters are indistinguishable from abbreviations.
_ONE_CASE = re.compile(r"[a-z]{12,}|[A-Z]{12,}")
# Rare words take nearly as many tokens as random letters, so the threshold is stricter for word-like strings:
# those with at least this fraction of their letter trigrams in the vocabulary.
_FAMILIAR_SHARE, _WORD_CHARS_PER_TOKEN = 0.4, 1.5

# BPE merging is quadratic in the length of a run, so very long runs are encoded in chunks.
_ENCODE_CHUNK_CHARS = 2_048

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_RESULT_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, redacted string"

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    max_chars_per_token: float = 2.2,
    min_length: int = 16,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Detect secrets and return ``doc_id``, the secret ``spans`` and the ``redacted`` text for each input row.

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then
    in ``KINDS`` order; spans of different kinds may overlap. Matches of ``PATTERNS`` are always reported. In addition,
    a run of at least ``min_length`` base64 or base64url characters is ``random`` if the ``.tiktoken`` vocabulary
    encodes it with fewer than ``max_chars_per_token`` characters per token. Known digest and id formats, and
    identifiers made of words and numbers, are exempt from that test. However, runs of twelve or more same-case letters
    are tested separately, even inside an identifier. Word-like runs must also have under 1.5 characters per token.

    A pattern's span covers its whole match, so an ``assign`` span begins at the key name, such as ``password``. Only
    the value is redacted, which leaves the name readable.

    Texts without secrets, including null and empty texts, have no spans and a null ``redacted``. Duplicate rows get
    the same result, and texts are scanned in full regardless of length.
    """
    ranks = read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    vocab_trigrams = {
        trigram for token in ranks for trigram in _trigrams(token) if trigram.isalpha()
    }
    candidate_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")

    def scan_batches(batches: Batches) -> Batches:
        encoder = build_rank_encoder(ranks)
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            spans = _find_pattern_spans(chunk["text"], texts)
            for text, row_spans in zip(texts, spans):
                row_spans += [
                    ("random", *match.span())
                    for match in _matches_outside_spans(
                        row_spans, candidate_pattern.finditer(text)
                    )
                    if _is_random(
                        match[0], encoder, vocab_trigrams, max_chars_per_token
                    )
                ]
                row_spans.sort(key=_span_start)
            redacted = [
                _redact(text, row_spans, mask) if row_spans else None
                for text, row_spans in zip(texts, spans)
            ]
            columns = [
                chunk["doc_id"],
                pa.array(spans, _SPANS_TYPE),
                pa.array(redacted, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "spans", "redacted"])

    return select_texts(docs).mapInArrow(scan_batches, _RESULT_SCHEMA)


def chars_per_token(string: str, encoder: tiktoken.Encoding) -> float:
    chunks = (
        string[offset : offset + _ENCODE_CHUNK_CHARS]
        for offset in range(0, len(string), _ENCODE_CHUNK_CHARS)
    )
    return len(string) / sum(len(encoder.encode_ordinary(chunk)) for chunk in chunks)


def _span_start(span: Span) -> int:
    return span[1]


def _find_pattern_spans(column: pa.Array, texts: list[str]) -> list[list[Span]]:
    """Return each text's sorted pattern matches. Arrow's much faster regex engine prefilters the few matching rows."""
    spans = [[] for _ in texts]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            matches = _MATCHERS[kind].finditer(texts[row])
            spans[row] += [
                (kind, *match.span())
                for match in matches
                if len(match[1]) >= min_length
            ]
    return [sorted(row_spans, key=_span_start) for row_spans in spans]


def _matches_outside_spans(
    spans: list[Span], matches: Iterable[re.Match]
) -> list[re.Match]:
    """Return the matches that are not fully contained in any of the sorted ``spans``."""
    max_ends = list(accumulate((end for _, _, end in spans), max, initial=0))
    return [
        match
        for match in matches
        if max_ends[bisect_right(spans, match.start(), key=_span_start)] < match.end()
    ]


def _trigrams(word: bytes) -> list[bytes]:
    return [word[i : i + 3].lower() for i in range(len(word) - 2)]


def _is_random(
    candidate: str, encoder: tiktoken.Encoding, vocab_trigrams: set[bytes], limit: float
) -> bool:
    """Check for low token efficiency. Digests and ids are exempt, and identifiers are tested on their long words."""
    if _KNOWN_NON_SECRET.fullmatch(candidate):
        return False
    parts = [
        part
        for segment in candidate.split("/")
        if not _KNOWN_NON_SECRET.fullmatch(segment)
        for part in _NAME_SEPARATOR.split(segment)
    ]
    if not all(map(_NAME_PART.fullmatch, parts)):
        return chars_per_token(candidate, encoder) < limit
    return any(
        _is_random_word(word, encoder, vocab_trigrams, limit)
        for part in parts
        for word in _ONE_CASE.findall(part)
    )


def _is_random_word(
    word: str, encoder: tiktoken.Encoding, vocab_trigrams: set[bytes], limit: float
) -> bool:
    trigrams = _trigrams(word.encode())
    if (
        sum(trigram in vocab_trigrams for trigram in trigrams) / len(trigrams)
        >= _FAMILIAR_SHARE
    ):
        return chars_per_token(word.lower(), encoder) < min(
            limit, _WORD_CHARS_PER_TOKEN
        )
    return chars_per_token(word, encoder) < limit


def _secret_bounds(text: str, span: Span) -> tuple[int, int]:
    """Return the start and end offsets in ``text`` of the span's secret value."""
    kind, start, end = span
    return (
        _MATCHERS[kind].match(text, start, end).span(1)
        if kind in _MATCHERS
        else (start, end)
    )


def _redact(text: str, spans: list[Span], mask: str) -> str:
    unredacted_parts, max_end = [], 0
    for start, end in sorted(_secret_bounds(text, span) for span in spans):
        if start > max_end or not unredacted_parts:
            unredacted_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*unredacted_parts, text[max_end:]])

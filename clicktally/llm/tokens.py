"""Public tokenizers. Vocabulary files are read on the driver and serialized with the tasks."""

import base64
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex for byte-level BPE. The most common alternative comes first, for speed.
_SPLIT_PATTERN = (
    r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken is slow or fails on very long runs, and it supports a different Unicode version than tokenizers.
_LONG_RUN = r"\S{500}|\s{500}"
_UNASSIGNED_CHARACTER = r"[^\pL\pN\pM\pP\pS\pZ\pC]"


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory given by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_rank_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Vocabulary:
    """Encodes text to token ids using a ``tokenizers`` JSON file, without adding special tokens.

    For a plain byte-level BPE vocabulary, tiktoken computes the same ids five times as fast, so it is used as the
    fast path. Other vocabularies and edge-case texts fall back to ``tokenizers``.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(path or tokenizer_file("byte_bpe_50k.json")).read_text(
            encoding="utf-8"
        )
        parsed = json.loads(self._definition)
        self._added = [token["content"] for token in parsed["added_tokens"]]
        self._ranks = _extract_byte_ranks(parsed)
        self.size = len(parsed["model"]["vocab"]) + len(self._added)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_general", "_fast")
        }

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return build_rank_encoder(self._ranks)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as uint32 token ids, without truncation."""
        fallback_masks = [pc.match_substring(texts, token) for token in self._added]
        fallback_masks.append(pc.match_substring_regex(texts, _UNASSIGNED_CHARACTER))
        fallback_masks.append(
            pc.match_substring_regex(texts.cast(pa.large_binary()), _LONG_RUN)
        )
        needs_fallback = np.logical_or.reduce(
            [mask.to_numpy(zero_copy_only=False) for mask in fallback_masks]
        )
        return [
            (
                np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )
                if use_fallback or self._ranks is None
                else self._fast.encode_to_numpy(text, disallowed_special=())
            )
            for text, use_fallback in zip(texts.to_pylist(), needs_fallback)
        ]


def _extract_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as tiktoken ranks if it is plain byte-level BPE with ids in merge order, else None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    # Byte-level BPE files store a printable byte as itself and the n-th non-printable byte as code point 256 + n.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    to_byte = {256 + n: byte for n, byte in enumerate(non_printable)}
    tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged)
    }
    return {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in tokens.items()
    }

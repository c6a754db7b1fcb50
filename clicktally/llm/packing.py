"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import (
    Batches,
    to_binary_array,
    iter_chunks,
    from_binary_array,
    to_numpy,
    concat_ranges,
)
from clicktally.llm.corpus import total_text_bytes, select_texts
from clicktally.llm.tokens import Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class BestFitPacker:
    """Pack items into fixed-capacity bins, assigning each to the fullest bin that can fit it.

    A segment tree indexes the possible remaining capacities. Each node stores the maximum remaining capacity of any
    open bin in its range, so finding the best fit takes one root-to-leaf traversal regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Add an item of size 1 to ``capacity`` and return its bin id and offset within that bin."""
        if self._tree[1] < size:
            bin_id, free_space = self.bins, self.capacity
            self.bins += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < size)
            free_space = node - self._leaves
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > size:
            self._with_room.setdefault(free_space - size, []).append(bin_id)
            self._refresh(free_space - size)
        return bin_id, self.capacity - free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._with_room[free_space] else 0
        while node and self._tree[node] != max_free_space:
            self._tree[node] = max_free_space
            node, max_free_space = node // 2, max(max_free_space, self._tree[node ^ 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    shard_bytes: int = 48 << 20,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and pack them into sequences of at most ``max_tokens``.

    Only documents over that limit are split, and every piece but the first is full length. Pieces are hash-partitioned
    into shards of about ``shard_bytes`` of text, so each shard has the corpus's length distribution. One task packs
    each shard, which costs about one extra sequence per shard compared with packing globally.

    Returns one row per piece: ``doc_id``, zero-based ``piece`` index, ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` in that sequence. Null or empty text
    produces only ``eos_token_id``. Duplicate rows are packed separately. Ties in length are broken by id, so the
    result does not depend on the order or partitioning of the input.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    texts = select_texts(docs)
    vocabulary = Vocabulary(tokenizer_path)
    shuffle_dtype = "<u2" if max(vocabulary.size - 1, eos_token_id) < 1 << 16 else "<u4"

    def tokenize_and_split(batches: Batches) -> Batches:
        eos = np.array([eos_token_id], np.uint32)
        for chunk in iter_chunks(batches):
            encoded = vocabulary.encode(chunk["text"])
            token_counts = np.array([len(ids) + 1 for ids in encoded])
            piece_counts = -(-token_counts // max_tokens)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                np.repeat(token_counts - (piece_counts - 1) * max_tokens, piece_counts)
                + piece_indices * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            ids = np.concatenate(
                [part for ids in encoded for part in (ids, eos)]
            ).astype(shuffle_dtype)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(to_numpy(chunk["doc_id"]), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths),
                }
            )

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(max_tokens)
        shard_id = TaskContext.get().partitionId()
        for chunk in iter_chunks(batches, "ids"):
            bin_ids, offsets = np.array(
                [packer.place(size) for size in chunk["length"].to_pylist()]
            ).T
            ids = to_binary_array(
                from_binary_array(chunk["ids"], shuffle_dtype).astype("<u4"),
                to_numpy(chunk["length"]),
            )
            packed_columns = {
                "ids": ids,
                "sequence_id": bin_ids + (shard_id << 32),
                "offset": offsets.copy(),
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns)) | packed_columns
            )

    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .repartition(total_text_bytes(texts) // shard_bytes + 1, "doc_id", "piece")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

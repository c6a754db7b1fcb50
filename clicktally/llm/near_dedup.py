"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Only connected components are needed, not every edge, so no step materializes all pairs in a bucket:

1. Documents that share MinHash bands are compared using only their odd sketches, and likely matches form
   *clusters*. This eliminates most false positives before any shingles are shuffled.
2. The shingles of clustered documents are shuffled by cluster, and exact similarity determines the final components.

Both steps use ``_find_components``, which compares documents within tasks and emits only spanning forest edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import (
    Batches,
    to_binary_array,
    iter_chunks,
    to_list_array,
    counts_to_offsets,
    make_arrow_mapper,
)
from clicktally.llm.components import EDGE_SCHEMA, components
from clicktally.llm.corpus import hint_shuffle_join, stored, select_texts
from clicktally.llm.minhash import MinHash, hamming_distance
from clicktally.llm.overlap import count_shared_shingles
from clicktally.llm.salting import explode_salts, salt, collect_salts

_SKETCHES = (
    "doc_id long, n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)
_COMPARED = ("doc_id", "component", "agreements", "n_shingles", "sketch", "shingles")

_FIRST_VISITS, _VISITS_GROWTH = 2, 64
# When sizing blocks, this many bytes of shingles count as one additional document.
_BYTES_PER_MEMBER = 8_192
_SHINGLES_AT_ONCE = 16_384


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 2_048
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle produces one shingle.
    Null, empty or blank text has no shingles and never matches. Long texts are not truncated. ``block_size`` is the
    approximate maximum number of documents a task holds for comparison; it does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component)
    and ``kept`` (whether the document has that id). Duplicate rows get the same result. Different texts with the
    same id are treated as one document with the union of their edges.
    """
    texts = select_texts(docs)
    sketches = stored(
        texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCHES)
    ).withColumn("salt", salt("doc_id"))
    # Identical shingle sets have identical matches, so deduplicate on a 128-bit fingerprint of the full set.
    distinct = stored(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *[F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")],
            collect_salts(),
        )
    )
    candidates = stored(_find_candidates(distinct, minhash))
    bucketed = candidates.withColumn("group", F.explode("buckets")).drop("buckets")
    clustered = _get_cluster_members(
        candidates.drop("buckets"),
        _find_components(bucketed, texts, minhash, block_size),
    )
    roots = _find_components(
        stored(_with_shingles(clustered, texts, minhash)), texts, minhash, block_size
    )
    component_lookup = explode_salts(
        _with_component(distinct, roots).select("fingerprint", "component", "salts")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(component_lookup, ["fingerprint", "salt"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        shingle_sets = minhash.shingle_sets(chunk["text"])
        signatures = minhash.signatures(shingle_sets)
        bands = minhash.band_keys(signatures)
        sketches = minhash.odd_sketches(signatures)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "bands": to_list_array(bands.ravel(), np.full(*bands.shape)),
                "sketch": to_binary_array(sketches, np.full(*sketches.shape)),
            }
        )


def _find_candidates(distinct: DataFrame, minhash: MinHash) -> DataFrame:
    """Return documents that share enough bands with others, along with the LSH ``buckets`` to compare them in.

    A matching pair shares several bands but only needs comparing in the rarest. Each document can therefore skip its
    most frequent bands, which avoids most comparisons between texts that only share a common passage. A bucket is
    keyed by the minimum ``doc_id`` with that band, so the bands of a set of near duplicates collapse into few buckets.
    ``agreements`` is the total frequency of a document's shared bands, which is highest for the original document.
    """
    doc_bands = distinct.select(
        "doc_id", salt("doc_id"), F.explode("bands").alias("band")
    )
    bands = doc_bands.groupBy("band").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("bucket"), collect_salts()
    )
    bands_by_frequency = F.sort_array(F.collect_set(F.struct("size", "band", "bucket")))
    prefix_length = F.size("bands") - (minhash.shared_bands - 1)
    return (
        doc_bands.join(explode_salts(bands.filter(F.col("size") > 1)), ["band", "salt"])
        .groupBy("doc_id")
        .agg(bands_by_frequency.alias("bands"), F.sum("size").alias("agreements"))
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "agreements",
            F.array_distinct(F.slice("bands.bucket", 1, prefix_length)).alias(
                "buckets"
            ),
        )
        .join(distinct.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )


def _get_cluster_members(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return all clustered documents, with their cluster id as ``group``."""
    roots = clusters.select("low", "low").toDF("doc_id", "group").distinct()
    return roots.union(clusters).join(candidates, "doc_id")


def _with_shingles(df: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Add a ``shingles`` column containing each document's full shingle set."""

    def add_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            shingle_sets = [
                shingles.tobytes() for shingles in minhash.shingle_sets(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.binary())
            )

    with_texts = hint_shuffle_join(df).join(texts, "doc_id").distinct()
    schema = (
        with_texts.drop("text").withColumn("shingles", F.lit(b"")).schema.toNullable()
    )
    return with_texts.mapInArrow(add_shingles, schema).filter(F.length("shingles") > 0)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(
        F.col("high").alias("doc_id"), F.col("low").alias("root")
    )
    return (
        df.join(root_lookup, "doc_id", "left")
        .withColumn("component", F.coalesce("root", "doc_id"))
        .drop("root")
    )


def _find_components(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Find connected components from matches within each ``group``, using ``shingles`` if present, else sketches.

    Groups are split into blocks that fit in a task, and nearly all need only one. In larger groups, members outside
    the largest component also probe other blocks. One probe each connects a large set of near duplicates in linear
    time. Members that cannot have another match, such as texts that only share a passage, are then pruned. The probe
    count grows each round until the few remaining members have been compared against every block.
    """
    initial_columns = {
        "component": F.col("doc_id"),
        "shared": F.col("n_shingles"),
        "salt": salt("doc_id"),
    }
    members = members.withColumns(initial_columns)
    roots = None
    for visits in (
        _FIRST_VISITS * _VISITS_GROWTH**round_number for round_number in count()
    ):
        groups = stored(_find_unresolved_groups(members, block_size))
        has_more_blocks = F.col("blocks") > visits
        grouped = members.join(explode_salts(groups), ["group", "salt"]).filter(
            _may_reach_threshold(minhash, F.col("smallest"))
        )
        edges = _meet(grouped, visits).mapInArrow(
            make_arrow_mapper(partial(_build_spanning_forest, minhash), EDGE_SCHEMA),
            EDGE_SCHEMA,
        )
        roots = components(edges if roots is None else edges.union(roots))
        if groups.filter(has_more_blocks).isEmpty():
            return roots
        pending = stored(
            _with_component(
                grouped.filter(has_more_blocks).select(members.columns), roots
            )
        )
        unresolved_groups = stored(_find_unresolved_groups(pending, block_size))
        if unresolved_groups.isEmpty():
            return roots
        members = stored(
            _prune_members(
                pending.join(
                    explode_salts(unresolved_groups), ["group", "salt"], "left_semi"
                ),
                texts,
                minhash,
            )
        )


def _find_unresolved_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Return multi-component groups with their block count, ``largest`` component, ``smallest`` set size and ``hub``."""
    size = (
        1 + (F.length("shingles") / _BYTES_PER_MEMBER).cast("long")
        if "shingles" in members.columns
        else F.lit(1)
    )
    return (
        members.groupBy("group", "component")
        .agg(
            F.sum(size).alias("size"),
            F.min("n_shingles").alias("smallest"),
            F.max(F.struct("agreements", "doc_id")).alias("hub"),
            collect_salts(),
        )
        .groupBy("group")
        .agg(
            F.ceil(F.sum("size") / block_size).alias("blocks"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            F.max("hub")["doc_id"].alias("hub"),
            F.count("*").alias("components"),
            F.bit_or("salts").alias("salts"),
        )
        .filter(F.col("components") > 1)
    )


def _may_reach_threshold(minhash: MinHash, min_size: Column) -> Column:
    """Check whether a set of at least ``min_size`` shingles could match, assuming it contains all ``shared`` ones."""
    min_union_size = F.col("n_shingles") + F.greatest(
        min_size - F.col("shared"), F.lit(0)
    )
    return 100 * F.col("shared") >= minhash.percent * min_union_size


def _prune_members(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep only members that share enough shingles with other components to possibly match one."""
    shingle_sets = members
    if "shingles" not in members.columns:
        shingle_sets = stored(
            _with_shingles(
                members.select("doc_id", "component").distinct(), texts, minhash
            )
        )
    return (
        members.drop("shared")
        .join(count_shared_shingles(shingle_sets), "doc_id")
        .filter(_may_reach_threshold(minhash, F.lit(0)))
    )


def _meet(grouped: DataFrame, visits: int) -> DataFrame:
    """Assign each member to one ``block`` as a build row (``resident``) and to subsequent blocks as a probe row.

    Build rows sort first. The hub comes first in every block, because edited copies often match only their original.
    """
    is_hub = F.col("doc_id") == F.col("hub")
    in_largest = F.col("component") == F.col("largest")
    n_replicas = (
        F.when(is_hub, F.col("blocks"))
        .when(in_largest, 1)
        .otherwise(F.least("blocks", F.lit(visits)))
    )
    primary_block = F.pmod(F.xxhash64("doc_id", "group"), "blocks")
    return (
        grouped.withColumn("step", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            F.xxhash64("group", F.pmod(primary_block + F.col("step"), "blocks")).alias(
                "block"
            ),
            (is_hub | (F.col("step") == 0)).alias("resident"),
            *[name for name in _COMPARED if name in grouped.columns],
        )
        .repartition("block")
        .sortWithinPartitions("block", F.desc("resident"), F.desc("agreements"))
    )


def _build_spanning_forest(
    minhash: MinHash, batches: Batches
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges, buffering one block's build rows at a time and streaming its probe rows."""
    rows = (
        row for chunk in iter_chunks(batches, "sketch") for row in chunk.to_pylist()
    )
    for _, block_rows in groupby(rows, itemgetter("block")):
        block = None
        for is_build_side, documents in groupby(block_rows, itemgetter("resident")):
            if is_build_side:
                block = _Block(list(documents), minhash)
                yield from block.inner_links()
            elif block is not None:
                yield from (
                    edge
                    for probe in documents
                    for edge in block.links_of(probe, probe["component"])
                )


class _Block:
    """The build rows of one block and their current component assignments."""

    def __init__(self, build_rows: list[dict], minhash: MinHash):
        self._minhash = minhash
        self._residents = build_rows
        self._components = np.array([member["component"] for member in build_rows])
        self._sizes = np.array([member["n_shingles"] for member in build_rows])
        self._sketches = np.stack(
            [np.frombuffer(member["sketch"], np.uint64) for member in build_rows]
        )

    def inner_links(self) -> Iterator[tuple[int, int]]:
        for index in range(1, len(self._residents)):
            yield from self.links_of(
                self._residents[index], self._components[index], among=index
            )

    def links_of(
        self, document: dict, component: int, among: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield one edge to each other component that the document matches within the first ``among`` build rows."""
        size = document["n_shingles"]
        sizes = self._sizes[:among]
        minhash = self._minhash
        passes_size_filter = 100 * np.minimum(
            size, sizes
        ) >= minhash.percent * np.maximum(size, sizes)
        candidates = np.flatnonzero(
            passes_size_filter & (self._components[:among] != component)
        )
        distance = hamming_distance(
            self._sketches[candidates], np.frombuffer(document["sketch"], np.uint64)
        )
        may_match = distance <= minhash.most_odd_bits
        pending = candidates[may_match][np.argsort(distance[may_match], kind="stable")]
        batch_size = 1
        # Verify the nearest sketch alone first: it usually matches, so the rest of its component can be skipped.
        while len(pending):
            for member in self._confirmed(document, pending[:batch_size]):
                if self._components[member] != component:
                    self._components[self._components == self._components[member]] = (
                        component
                    )
                    endpoints = document["doc_id"], self._residents[member]["doc_id"]
                    yield max(endpoints), min(endpoints)
            pending = pending[batch_size:]
            batch_size = 1 + _SHINGLES_AT_ONCE // size
            pending = pending[self._components[pending] != component]

    def _confirmed(self, document: dict, members: np.ndarray) -> np.ndarray:
        """Filter ``members`` by exact Jaccard similarity to the document, or return all if shingles are not loaded."""
        if "shingles" not in document:
            return members
        shingles = np.frombuffer(document["shingles"], np.uint64)
        buffers = [self._residents[member]["shingles"] for member in members]
        member_shingles = np.frombuffer(b"".join(buffers), np.uint64)
        sizes = np.array([len(data) // shingles.itemsize for data in buffers])
        is_shared = (
            shingles.take(np.searchsorted(shingles, member_shingles), mode="clip")
            == member_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return members[
            100 * n_shared >= self._minhash.percent * (len(shingles) + sizes - n_shared)
        ]

"""Near-duplicate detection on word shingles, using LSH banding of HyperMinHash sketches.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match on a band
of registers share a bucket. Two passes avoid expanding a bucket into all of its pairs:

1. Compare each member with its bucket's smallest node, which links most duplicates in linear time.
2. In buckets that still span multiple components, compare only cross-component pairs, in tiles of
   bounded size. Shingles unique to a text give an exact upper bound on its similarity, which prunes
   most near misses: whole members before tiling, and individual pairs within each tile.

Both passes filter pairs by estimated Jaccard similarity before fetching and comparing their texts.
Each tile fetches a text once and emits only the edges needed to connect its components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agendario.llm import hyperminhash
from agendario.llm.batches import flatten, map_slices
from agendario.llm.components import smallest_reachable
from agendario.llm.tables import (
    broadcast_if_small,
    materialize_result,
    deduplicate_by_id,
    repartition_if_small,
)
from agendario.session import materialize

# The low bits of a bucket key encode its band index.
_BAND_MASK = hyperminhash.NUM_BUCKETS - 1

# When sizing blocks, a member counts as one slot per this many shingles.
_SHINGLES_PER_SLOT = 4096
_TILE_KEYS = ("bucket", "low", "high")
_CANDIDATES_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TILE_KEYS, "node", "component"], pa.int64()),
        "partners": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH settings for near-duplicate detection.

    Five registers per band give 51 bands, so a pair with similarity 0.75 misses every band with a
    probability of about one in a million. The estimate may be up to ``sigmas`` standard errors below
    the threshold. A tile holds two blocks of about ``block_size`` members, fewer for long texts.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_registers: int = 5
    sigmas: float = 5.0
    block_size: int = 128

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two non-empty sets of unhashed shingles meet the Jaccard threshold."""
        n_shared = len(left & right)
        return n_shared / (len(left) + len(right) - n_shared) >= self.threshold


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The full ``text`` is lowercased (A to Z only) and split on ASCII whitespace. A text shorter than
    the shingle size yields one shingle. Null or blank texts yield none and never match. Every edge
    is verified on the full shingle sets. A component is identified by its smallest id, which is the
    document kept. Rows with a null id are dropped; duplicate ids resolve to the smallest text.
    """

    def build_groups() -> DataFrame:
        docs_with_id = docs.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        text_bytes = F.coalesce("text", F.lit("")).cast("binary")
        texts = deduplicate_by_id(docs_with_id, "doc_id", "text").withColumn(
            "text", text_bytes
        )
        sketches = materialize(
            _compute_sketches(repartition_if_small(texts), similarity)
        )
        nodes = materialize(
            sketches.dropna(subset="digest")
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
        )
        components = _find_duplicate_components(
            nodes.drop("digest"), texts.toDF("node", "text"), similarity
        )
        digest_components = nodes.select("digest", "node").join(
            components, "node", "left"
        )
        component = F.coalesce("component", "node", "doc_id")
        return sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group and all rows with a null id. Columns are unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    return unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs.doc_id == duplicate_ids.doc_id,
        "left_anti",
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterable[bytes]:
    words = text.lower().split()
    return map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    hashes = np.sort(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, _iter_shingles(text, shingle_words)),
            np.uint64,
        )
    )
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return flatten(sketches)[0].view(hyperminhash.SKETCH_DTYPE)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        hashes = _hash_shingles(text, similarity.shingle_words)
        if not len(hashes):
            return 0, None, None
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            hyperminhash.build_sketch(hashes),
        )

    result_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
    )
    sketch_struct = map_slices(
        F.col("text"),
        lambda batch: pa.array(
            [sketch_text(text) for text in batch.to_pylist()], result_type
        ),
        "n_shingles long, digest binary, sketch binary",
    )
    return texts.select("doc_id", sketch_struct.alias("set")).select("doc_id", "set.*")


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize(_lsh_bucket_members(nodes, similarity))
    candidate_nodes = broadcast_if_small(materialize(members.select("node").distinct()))
    nodes = materialize(nodes.join(candidate_nodes, "node", "left_semi"))
    sketches = nodes.select("node", "sketch")
    texts = materialize(texts.join(candidate_nodes, "node", "left_semi"))

    initial_pairs = (
        members.where("node != first").select("first", "node").toDF("a", "b").distinct()
    )
    candidate_pairs = _filter_by_estimated_jaccard(initial_pairs, sketches, similarity)
    components = smallest_reachable(_verify_pairs(candidate_pairs, texts, similarity))

    unresolved = materialize(_unresolved_bucket_members(members, components))
    unresolved_texts = texts.join(unresolved, "node", "left_semi")
    overlaps = materialize(
        _count_shared_shingles(
            unresolved_texts, nodes.select("node", "size"), similarity
        )
    )
    eligible_members = materialize(
        _filter_by_overlap_bound(
            materialize(unresolved.join(overlaps, "node")), similarity
        )
    )
    tile_candidates = materialize(
        _find_candidates(eligible_members, sketches, similarity)
    )
    new_edges = materialize(_verify_tile_candidates(tile_candidates, texts, similarity))
    return smallest_reachable(new_edges.union(components))


def _lsh_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the smallest node as ``first``."""
    n_bands = hyperminhash.NUM_BUCKETS // similarity.band_registers
    band_bytes = similarity.band_registers * hyperminhash.REGISTER_BYTES
    band = F.col("band")
    band_hash = F.xxhash64(F.substring("sketch", band * band_bytes + 1, band_bytes))
    postings = nodes.withColumn("band", F.explode(F.lit(list(range(n_bands))))).select(
        band_hash.bitwiseAND(~_BAND_MASK).bitwiseOR(band).alias("bucket"), "node"
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    return postings.join(materialize(buckets.where("n > 1").drop("n")), "bucket")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add the value of node ``a`` as ``left`` and that of node ``b`` as ``right``."""
    return pairs.join(values.toDF("a", "left"), "a").join(
        values.toDF("b", "right"), "b"
    )


def _filter_by_estimated_jaccard(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def check_estimates(batch: pa.StructArray) -> pa.Array:
        left, right = map(_unpack_sketches, batch.flatten())
        may_match = hyperminhash.may_reach_threshold(
            left, right, similarity.threshold, similarity.sigmas
        )
        return pa.array(may_match)

    is_candidate = map_slices(F.struct("left", "right"), check_estimates, "boolean")
    return _join_pair_values(pairs, sketches).where(is_candidate).select("a", "b")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def is_similar(*pair: bytes) -> bool:
        return similarity.holds(
            *(set(_iter_shingles(text, similarity.shingle_words)) for text in pair)
        )

    def verify_batch(batch: pa.StructArray) -> pa.Array:
        return pa.array(
            map(is_similar, *(side.to_pylist() for side in batch.flatten())), pa.bool_()
        )

    is_match = map_slices(F.struct("left", "right"), verify_batch, "boolean")
    return materialize(
        _join_pair_values(materialize(pairs), texts).where(is_match).select("a", "b")
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, each with its current ``component``."""
    labelled = materialize(
        members.join(components, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_buckets = materialize(
        labelled.groupBy("bucket").agg(has_multiple_components).where("mixed")
    )
    return labelled.join(unresolved_buckets, "bucket", "left_semi")


def _count_shared_shingles(
    texts: DataFrame, sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's shingle count (``size``) and how many are ``shared`` with other nodes."""

    def hash_batch(batch: pa.Array) -> pa.Array:
        hash_arrays = [
            _hash_shingles(text, similarity.shingle_words) for text in batch.to_pylist()
        ]
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
        )

    shingle_sets = texts.select(
        "node", map_slices(F.col("text"), hash_batch, "array<long>").alias("set")
    )
    postings = shingle_sets.select("node", F.explode_outer("set").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    n_shared = (F.col("size") - F.zeroifnull("own")).alias("shared")
    return sizes.join(unique_counts, "node", "left").select("node", "size", n_shared)


def _filter_by_overlap_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match if their bucket's smallest set had all their shared shingles."""
    min_sizes = materialize(
        members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    min_union_size = F.col("size") + F.greatest(
        F.col("smallest") - F.col("shared"), F.lit(0)
    )
    may_match = F.col("shared") / min_union_size >= similarity.threshold
    return members.join(min_sizes, "bucket").where(may_match).drop("smallest")


def _find_candidates(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return tile members with the ``partners`` in other components that pass the sketch filter.

    A bucket's largest component and its remaining members are hashed into separate blocks. Blocks
    of the largest component are never paired, so a huge component is compared only with the rest.
    """

    def count_blocks(n_slots: Column) -> Column:
        return F.ceil(n_slots / similarity.block_size)

    slots = F.least(
        F.ceil(F.col("size") / _SHINGLES_PER_SLOT), F.lit(similarity.block_size)
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(slots).alias("n")
    )
    layout = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        count_blocks(F.max("n")).alias("inner"),
        count_blocks(F.sum("n") - F.max("n")).alias("outer"),
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, F.col("outer") + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, "outer")
    )
    last_partner_block = (
        F.col("outer") + F.when(in_largest, 0).otherwise(F.col("inner")) - 1
    )
    member = F.struct("node", "component", "block", "shared", "sketch")
    tiles = (
        members.join(materialize(layout.where(F.col("outer") > 0)), "bucket")
        .join(sketches, "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner_block)))
        .groupBy(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        .agg(F.collect_list(member).alias("members"))
        .where(F.size("members") > 1)
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                tile_key | candidate
                for tile_key, tile_members in zip(
                    batch.select(_TILE_KEYS).to_pylist(), batch["members"]
                )
                for candidate in _find_tile_candidates(
                    tile_members.values, similarity, **tile_key
                )
            ]
            yield pa.RecordBatch.from_pylist(candidates, _CANDIDATES_SCHEMA)

    return tiles.mapInArrow(compare_tiles, from_arrow_schema(_CANDIDATES_SCHEMA))


def _find_tile_candidates(
    members: pa.StructArray,
    similarity: SimilarityConfig,
    bucket: int,
    low: int,
    high: int,
) -> Iterator[dict]:
    """Yield candidates, listing each pair under one node and only in its first matching band."""
    *numeric_columns, packed_sketches = members.flatten()
    nodes, components, blocks, n_shared = (
        column.to_numpy() for column in numeric_columns
    )
    sketches = _unpack_sketches(packed_sketches)
    max_overlap = np.minimum.outer(n_shared, n_shared)
    max_jaccard = max_overlap / (
        np.add.outer(sketches["size"], sketches["size"]) - max_overlap
    )
    is_cross_component = (np.less if low == high else np.not_equal).outer(
        components, components
    )
    pair_mask = (
        is_cross_component
        & np.outer(blocks == low, blocks == high)
        & (max_jaccard >= similarity.threshold)
    )
    if not pair_mask.any():
        return
    left, right = sketches[np.array(pair_mask.nonzero())]
    first_band = hyperminhash.first_matching_band(
        left, right, similarity.band_registers
    )
    may_match = hyperminhash.may_reach_threshold(
        left, right, similarity.threshold, similarity.sigmas
    )
    pair_mask[pair_mask.nonzero()] = may_match & (first_band == bucket & _BAND_MASK)
    for i in np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1)):
        yield {
            "node": nodes[i],
            "component": components[i],
            "partners": nodes[pair_mask[i]],
        }


def _verify_tile_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the components of verified pairs, skipping components already merged."""

    def iter_edges(tile: list[dict]) -> Iterator[tuple[int, int]]:
        shingle_sets = {
            row["node"]: set(_iter_shingles(row["text"], similarity.shingle_words))
            for row in tile
        }
        components = {row["node"]: row["component"] for row in tile}
        for node, partner in (
            (row["node"], other) for row in tile for other in row["partners"]
        ):
            target, source = components[node], components[partner]
            if target != source and similarity.holds(
                shingle_sets[node], shingle_sets[partner]
            ):
                components = {
                    member: target if label == source else label
                    for member, label in components.items()
                }
                yield target, source

    def verify_tiles(tiles: pa.ListArray) -> pa.Array:
        edge_type = pa.struct({"a": pa.int64(), "b": pa.int64()})
        return pa.array(
            [list(iter_edges(tile.as_py())) for tile in tiles], pa.list_(edge_type)
        )

    members = F.collect_list(F.struct("node", "component", "partners", "text")).alias(
        "members"
    )
    tiles = candidates.join(texts, "node").groupBy(*_TILE_KEYS).agg(members)
    edges = map_slices(
        F.col("members"), verify_tiles, "array<struct<a: long, b: long>>"
    )
    return tiles.select(F.inline(edges))

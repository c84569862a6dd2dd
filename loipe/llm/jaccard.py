"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see `parity`).

1. Prefilter. Count each document's leading block keys across the corpus. A document with more
   unique keys than a similar set could lack has no match. Most documents are pruned here, before
   their text is shuffled.
2. Deduplicate the remaining candidates to one node per distinct shingle set.
3. Pigeonhole join. Similar sets share one of their rarest keys, so common passages generate no
   candidate pairs. The buckets of those keys are merged into groups by their minimum node id.
4. Verify each group tile by tile: check the Hamming bound first, then the exact intersection.
5. Groups too large for one tile only get a prepass at first. Their nodes are then joined again on
   individual sketch bits, which separates pairs that can still match from pairs that merely share
   a long passage.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit
hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loipe.llm import tiles
from loipe.llm.batches import (
    Columns,
    add_batch_columns,
    flat_map_batches,
    sanitized_text,
)
from loipe.llm.parity import SimilarityRule, build_bitmaps
from loipe.llm.steps import join_lookup, stored
from loipe.llm.words import spread
from loipe.operators.components import with_connected_component
from loipe.operators.joins import null_safe_join
from loipe.scratch import materialise_and_clean_up

_SET_SCHEMA = "n_shingles long, digest binary, slack long, n_bands int"
_KEY_SCHEMA = "node long, size long, key long, needed long"
_SHORTFALL_SENTINEL = -1


def find_similar_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster similar documents and return (doc_id, n_shingles, component_id) for each row.

    `component_id` is the minimum id in the document's connected component. A text shorter than the
    shingle width is one shingle. A text that is null or has no words has no shingles and matches
    nothing. Every row is a separate document, even if its id is duplicated or null; a component
    whose ids are all null has a null id. Other columns are ignored.
    """
    sizes = _compute_set_sizes(documents, rule)
    components = materialise_and_clean_up(
        documents.sparkSession,
        lambda: _find_components(_build_nodes(documents, sizes, rule), rule),
    )
    return null_safe_join(sizes, components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    A set is identified by the minimum id of its documents. The first DataFrame has
    (left_id, right_id, jaccard) with the smaller id on the left; the second has (doc_id, set_id).
    See `find_similar_groups` for edge cases.
    """
    sizes = _compute_set_sizes(documents, rule)
    nodes = _build_nodes(documents, sizes, rule)
    members = _group_by_blocks(nodes, rule)
    edges = _find_edges(
        tiles.build_covering_tiles(members), nodes, rule, every_pair=True
    )
    for side in ("left", "right"):
        edges = null_safe_join(
            edges, nodes.select("node", "first_id").toDF(side, f"{side}_id"), [side]
        )
    id_cols = ("left_id", "right_id")
    pairs = edges.select(F.least(*id_cols), F.greatest(*id_cols), "jaccard").toDF(
        *id_cols, "jaccard"
    )
    doc_sets = null_safe_join(
        sizes, nodes.select("digest", "first_id"), ["digest"], "left"
    )
    return pairs.distinct(), doc_sets.select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("set_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate similar documents, keeping the row with the minimum id in each group.

    Rows with no words belong to no group and are kept. Rows with a null id are also kept, as they
    cannot be matched to a result. If several rows share a kept id, the smallest text is kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    affected_ids = stored(
        find_similar_groups(documents, rule)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.bool_or(is_canonical).alias("is_kept"), F.count("*").alias("n_rows"))
        .filter("NOT is_kept OR n_rows > 1")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_lookup(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("is_kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_by_id = join_lookup(
            rows, duplicate_ids, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            duplicates_by_id.agg(F.min_by("row", F.struct("row.text")))
        )
    return deduplicated.select("row.*")


def _compute_set_sizes(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = documents.select("doc_id", "text")
    return stored(
        add_batch_columns(texts, partial(_compute_set_stats, rule), _SET_SCHEMA).drop(
            "text"
        )
    )


def _build_nodes(
    documents: DataFrame, sizes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return one node, with a representative text, for each shingle set that may have a match.

    `root` identifies the node's known component and is initialized to the node itself.
    """
    texts = documents.select("doc_id", "text")
    candidates = join_lookup(
        texts, _find_candidate_ids(texts, sizes, rule), ["doc_id"], "left_semi"
    )
    return stored(
        add_batch_columns(candidates, partial(_compute_set_stats, rule), _SET_SCHEMA)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first("n_shingles").alias("size"),
            F.first(sanitized_text()).alias("text"),
        )
        .filter("size > 0")
        .withColumn("node", F.monotonically_increasing_id())
    ).withColumn("root", F.col("node"))


def _find_candidate_ids(
    texts: DataFrame, sizes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ids that pass the prefilter, plus duplicate ids, whose rows it cannot distinguish."""

    def extract_leading_keys(batch: pa.Array, ids: pa.Array) -> Columns:
        row_indices, keys, _ = _keys(rule, rule.leading_keys, batch)
        return {"doc_id": ids.take(row_indices), "key": keys}

    in_odd_band = F.col("key").bitwiseAND(1) == 1
    unique_key_counts = (
        flat_map_batches(texts, extract_leading_keys, "doc_id long, key long", "doc_id")
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(
            F.count_if(in_odd_band).alias("odd"), F.count_if(~in_odd_band).alias("even")
        )
    )
    stats_by_id = sizes.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        *(F.max(name).alias(name) for name in ("slack", "n_bands")),
    )
    n_pruned_bands = sum(
        F.when(F.col(name) > F.col("slack"), 1).otherwise(0) for name in ("odd", "even")
    )
    is_candidate = (n_pruned_bands < F.col("n_bands")) | (F.col("n_rows") > 1)
    return stored(
        stats_by_id.join(unique_key_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id")
    )


def _group_by_blocks(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Group nodes by block key so that every similar pair shares at least one group."""

    def extract_block_keys(batch: pa.Array, ids: pa.Array, sizes: pa.Array) -> Columns:
        row_indices, keys, min_overlap = _keys(rule, rule.block_keys, batch)
        return {
            "node": ids.take(row_indices),
            "size": sizes.take(row_indices),
            "key": keys,
            "needed": min_overlap,
        }

    members = _group_by_rarest_keys(
        flat_map_batches(nodes, extract_block_keys, _KEY_SCHEMA, "node", "size")
    )
    return members.withColumn("part", F.col("node"))


def _group_by_bits(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Group nodes by individual sketch bits. Nodes with the same `part` need no comparison.

    This is a positional filter: at two sets' rarest shared bit, each one's `place` bounds their
    overlap. The overlap must cover nearly all of the smaller set, so two sets whose bounds are both
    too low cannot match in that group.
    """

    def extract_bit_keys(batch: pa.Array, ids: pa.Array, sizes: pa.Array) -> Columns:
        row_indices = spread(sizes.to_numpy())[0]
        keys = 2 * np.concatenate(rule.shingle_sets(batch)).view(np.int64)
        min_overlap = -(-sizes.to_numpy()[row_indices] * rule.percent // 100)
        return {
            "node": ids.take(row_indices),
            "size": sizes.take(row_indices),
            "key": keys,
            "needed": min_overlap,
        }

    members = _group_by_rarest_keys(
        flat_map_batches(nodes, extract_bit_keys, _KEY_SCHEMA, "node", "size")
    )
    can_match = rule.allows(F.col("size") - F.col("place"), F.col("size"))
    part = F.when(can_match, F.col("root")).otherwise(_SHORTFALL_SENTINEL)
    return members.join(nodes.select("node", "root"), "node").withColumn("part", part)


def _group_by_rarest_keys(keys: DataFrame) -> DataFrame:
    """Group nodes by their rarest shared keys and return (group, node, size, place).

    `place` is the key's rank among the node's shared keys, by descending frequency.
    """
    shared_keys = (
        keys.groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("node").alias("group"))
        .filter("holders > 1")
    )
    # Prefix filter: a match shares at least `needed` of a node's keys, so the rarest shared key
    # is never among the node's `needed - 1` most frequent keys.
    frequency_window = Window.partitionBy("node", F.col("key").bitwiseAND(1)).orderBy(
        F.desc("holders"), "group", "key"
    )
    return stored(
        null_safe_join(keys, shared_keys, ["key"])
        .repartition("node")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= needed")
        .groupBy("group", "node", "size")
        .agg(F.max("place").alias("place"))
    )


def _find_components(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (digest, component_id), using a prepass to skip most comparisons in large groups."""
    members = stored(tiles.with_slice_counts(_group_by_blocks(nodes, rule)))
    prepass_edges = _find_edges(tiles.build_prepass_tiles(members), nodes, rule).drop(
        "jaccard"
    )
    roots = stored(
        with_connected_component(
            nodes.drop("size", "text", "root"), "node", prepass_edges, "root"
        )
    )
    skewed_roots = roots.select("node", "root").join(
        members.filter("slices > 1"), "node", "left_semi"
    )
    skewed_nodes = stored(
        nodes.select("node", "size", "text").join(skewed_roots, "node")
    )
    extra_edges = _find_edges(
        tiles.build_covering_tiles(_group_by_bits(skewed_nodes, rule)),
        skewed_nodes,
        rule,
    ).drop("jaccard")
    return tiles.with_component_id(roots, extra_edges, "root").select(
        "digest", "component_id"
    )


def _find_edges(
    tile_assignments: DataFrame,
    nodes: DataFrame,
    rule: SimilarityRule,
    every_pair: bool = False,
) -> DataFrame:
    verify = partial(_verify_tile, rule, every_pair)
    schema = "left long, right long, jaccard double"
    return tiles.compare(
        tile_assignments, nodes.select("node", "root", "text"), verify, schema
    )


def _compute_set_stats(rule: SimilarityRule, texts: pa.Array) -> Columns:
    sets = rule.shingle_sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        "slack": [rule.slack(len(shingles)) for shingles in sets],
        "n_bands": [len(rule.bands(len(shingles))) for shingles in sets],
    }


def _keys(
    rule: SimilarityRule,
    key_fn: Callable[[np.ndarray, int], np.ndarray],
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of (row index, key, minimum overlap), with one entry per key of each text.

    The minimum overlap is the number of keys that a match must share in that key's band.
    """
    row_indices, keys, min_overlap = [], [], []
    for row_index, shingles in enumerate(rule.shingle_sets(texts)):
        for band in rule.bands(len(shingles)):
            row_indices.append(row_index)
            keys.append(key_fn(shingles, band))
            min_overlap.append(len(keys[-1]) - rule.slack(len(shingles)))
    counts = np.array([len(band_keys) for band_keys in keys], np.int64)
    return (
        np.repeat(np.array(row_indices, np.int64), counts),
        np.concatenate([np.empty(0, np.int64), *keys]),
        np.repeat(np.array(min_overlap, np.int64), counts),
    )


def _verify_tile(rule: SimilarityRule, every_pair: bool, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's roots: all if `every_pair`, else enough to keep connectivity."""
    sets = rule.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_bitmaps(sets)
    roots = tile["root"].to_numpy()
    component_ids = roots.copy()
    candidate_mask = tiles.candidate_pair_mask(tile)
    edges = []
    for left in np.argsort(roots):
        candidates = np.flatnonzero(
            candidate_mask[left] & (component_ids != component_ids[left])
        )
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            rule.allows(hamming_distances, sizes[left] + sizes[candidates])
        ]:
            min_root, max_root = sorted(component_ids[[left, right]])
            if min_root == max_root:
                continue
            total_size = sizes[left] + sizes[right]
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if rule.allows(total_size - 2 * overlap, total_size):
                edges.append(
                    {
                        "left": min_root,
                        "right": max_root,
                        "jaccard": overlap / (total_size - overlap),
                    }
                )
                if not every_pair:
                    component_ids[component_ids == max_root] = min_root
    if not every_pair:
        edges = [
            {"left": component_id, "right": root}
            for component_id, root in {*zip(component_ids, roots)}
        ]
    schema = pa.schema(
        {"left": pa.int64(), "right": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_pylist(edges, schema)

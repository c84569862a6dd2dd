"""Near-duplicate vector detection with cross-polytope LSH and exact cosine verification.

1. Deduplicate identical vectors into one node.
2. Hash each node to its home bucket and the next most likely buckets. Only keys and ids are
   shuffled, a few tables at a time to limit disk usage. Nodes with no candidates skip later steps.
3. Merge buckets that have the same leader node into a group.
4. Nodes within half the threshold angle of the same leader form a clique, by the triangle
   inequality. Links within such a core are counted without enumerating pairs, whatever its size.
5. Verify the remaining pairs tile by tile, each in the first group that contains both nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.llm import tiles
from loipe.llm.batches import ship_package
from loipe.llm.cross_polytope import CrossPolytopeIndex
from loipe.llm.steps import stored, materialize_and_clean_up
from loipe.operators.joins import null_safe_join, union_by_name
from loipe.scratch import materialise_and_clean_up

_HASH_BATCH_ROWS = 1024
_TABLES_PER_BATCH = 4
_FLOAT_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if the index selects them as candidates and
    their cosine similarity, in double precision, is at least `threshold`. The default index has
    over 99% recall at 0.93, and higher above it; lower thresholds need more tables or fewer hashes.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Every row counts as a separate vector, even if its id is duplicated.
    A row with a null id is kept unless it is connected to a row with a non-null id. Other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = F.col("embedding").cast("array<double>")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", vector).alias(salt) for salt in "ab")
    )
    vectors = embeddings.select(
        "vec_id",
        F.when(F.isnotnull("label") & _is_finite_nonzero(vector), digest).alias(
            "digest"
        ),
        F.xxhash64("label", F.size(vector)).alias("block"),
        F.col("embedding").alias("vector"),
    )
    components = materialise_and_clean_up(
        vectors.sparkSession,
        lambda: _find_components(_build_nodes(vectors), threshold, index),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return null_safe_join(vectors, components, ["digest"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _scaled_dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two structs' `values`, scaled by `largest` to avoid overflow."""
    products = F.zip_with(
        left["values"],
        right["values"],
        lambda x, y: (x / left["largest"]) * (y / right["largest"]),
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _build_nodes(vectors: DataFrame) -> DataFrame:
    """Deduplicate valid vectors into nodes with a (values, largest, length) vector struct.

    `length` is the L2 norm after scaling. Values keep their original type, since normalizing would
    promote floats to doubles and take twice the space.
    """
    nodes = (
        vectors.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("block", "vector")),
        )
    )
    vector = F.col("vector")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector).cast("double"))
    return stored(
        nodes.withColumn(
            "vector", F.struct(vector.alias("values"), max_abs.alias("largest"))
        )
        .withColumn(
            "vector",
            vector.withField("length", F.sqrt(_scaled_dot_product(vector, vector))),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "draw": F.col("digest.a")}
        )
    )


def _find_components(
    nodes: DataFrame, threshold: float, index: CrossPolytopeIndex
) -> DataFrame:
    """Find connected components and return (digest, n_links, component_id) for every node."""
    candidates = _assign_cores(_find_bucket_members(nodes, index), nodes, threshold)
    members = candidates.select(
        F.explode("groups").alias("group"),
        "node",
        "part",
        F.size("values").alias("size"),
    )
    verified = stored(
        tiles.compare(
            tiles.build_covering_tiles(members),
            candidates.drop("part"),
            partial(_verify_tile, threshold),
            "node long, n_links long, part long, joined_as long",
        )
    )
    core_sizes = candidates.groupBy("part").agg(F.sum("copies").alias("core_copies"))
    core_members = null_safe_join(
        candidates.select("node", "part"), core_sizes, ["part"]
    )
    cross_core_counts = verified.groupBy("node").agg(
        F.sum("n_links").alias("beyond_core")
    )
    n_links = (
        F.coalesce("core_copies", "copies") - 1 + F.coalesce("beyond_core", F.lit(0))
    )
    link_counts = (
        nodes.join(core_members, "node", "left")
        .join(cross_core_counts, "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("part", "node").alias("part"),
            n_links.alias("n_links"),
        )
    )
    edges = verified.select("part", "joined_as")
    return tiles.with_component_id(link_counts, edges, "part").select(
        "digest", "n_links", "component_id"
    )


def _find_bucket_members(nodes: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Return (group, node) memberships for the home buckets that another node also probes."""
    spark = nodes.sparkSession
    ship_package(spark)
    batch_starts = range(0, index.tables, _TABLES_PER_BATCH)
    probe_fns = (
        partial(_probe_buckets, nodes, index, slice(n, n + _TABLES_PER_BATCH))
        for n in batch_starts
    )
    matches = union_by_name(
        materialize_and_clean_up(spark, probe_fn) for probe_fn in probe_fns
    )
    return matches.select(
        "group", F.explode(F.array("node", "group")).alias("node")
    ).distinct()


def _probe_buckets(
    nodes: DataFrame, index: CrossPolytopeIndex, tables: slice
) -> DataFrame:
    """Return (group, node) where `node` probes a bucket in `tables` whose leader is `group`."""
    hashed = stored(
        nodes.select("node", "draw", "block", "vector.values").mapInArrow(
            partial(_hash_vectors, index, tables),
            "node long, draw long, buckets array<array<long>>",
        )
    )
    by_table = hashed.withColumn("buckets", F.explode("buckets"))
    by_home_bucket = by_table.groupBy(F.col("buckets")[0].alias("bucket"))
    leaders = by_home_bucket.agg(F.min_by("node", "draw").alias("group"))
    probes = by_table.select("node", F.explode("buckets").alias("bucket"))
    matches = null_safe_join(probes, leaders, ["bucket"]).filter(
        F.col("node") != F.col("group")
    )
    return matches.select("group", "node").distinct()


def _assign_cores(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Collect each member's groups and set `part` to its core's leader, or else its own node id."""
    half_angle_cos = math.sqrt((1 + threshold) / 2) + _FLOAT_TOLERANCE
    leaders = nodes.select("node", "vector", "draw").toDF("group", "leader", "draw")
    member_vectors = members.join(nodes.select("node", "vector", "copies"), "node")
    vector, leader = F.col("vector"), F.col("leader")
    is_in_core = (
        _scaled_dot_product(vector, leader)
        >= half_angle_cos * vector["length"] * leader["length"]
    )
    return stored(
        null_safe_join(member_vectors, leaders, ["group"])
        .withColumns(
            {"draw": F.when(is_in_core, F.col("draw")), "values": vector["values"]}
        )
        .groupBy("node")
        .agg(
            F.coalesce(F.min_by("group", "draw"), "node").alias("part"),
            F.collect_list("group").alias("groups"),
            *(F.first(name).alias(name) for name in ("values", "copies")),
        )
    )


def _hash_vectors(
    index: CrossPolytopeIndex, tables: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["values"])
        for dim in pc.unique(dims):
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _HASH_BATCH_ROWS):
                nodes = same_dim_rows.slice(start, _HASH_BATCH_ROWS)
                keys = index.buckets(
                    _normalize_rows(nodes["values"]), nodes["block"].to_numpy(), tables
                )
                yield nodes.select(["node", "draw"]).append_column(
                    "buckets", _to_nested_list_array(keys)
                )


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked node's link count and smallest reachable `part` within this tile."""
    vectors = _normalize_rows(tile["values"].combine_chunks())
    adjacency = tiles.candidate_pair_mask(tile) & (vectors @ vectors.T >= threshold)
    if adjacency.any():
        adjacency &= ~_already_compared_mask(tile)
    adjacency |= adjacency.T
    component_ids = tile["part"].to_numpy()
    while True:
        propagated_ids = np.where(adjacency, component_ids, component_ids[:, None]).min(
            axis=1
        )
        if (propagated_ids == component_ids).all():
            break
        component_ids = propagated_ids
    result = {
        "node": tile["node"],
        "n_links": adjacency @ tile["copies"].to_numpy(),
        "part": tile["part"],
        "joined_as": component_ids,
    }
    return pa.table(result).filter(adjacency.any(axis=1))


def _already_compared_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of row pairs that also share a group with a lower id than this tile's group."""
    group_lists = tile["groups"].combine_chunks()
    groups = group_lists.flatten().to_numpy()
    row_indices = group_lists.value_parent_indices().to_numpy()
    is_earlier = groups < tile["group"][0].as_py()
    earlier_groups, col_indices = np.unique(groups[is_earlier], return_inverse=True)
    membership = np.zeros((len(group_lists), len(earlier_groups)), bool)
    membership[row_indices[is_earlier], col_indices] = True
    shared_membership = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return shared_membership @ shared_membership.T > 0


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    lists = pa.array(values.ravel())
    for length in values.shape[:0:-1]:
        lists = pa.ListArray.from_arrays(np.arange(0, len(lists) + 1, length), lists)
    return lists

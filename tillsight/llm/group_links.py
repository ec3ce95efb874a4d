"""Connects similar members within groups of any size without materializing all pairs.

Each member is first compared with its group's leader through a join. Matching members (followers) link to the leader
and need no pairwise comparison, so a large group of near duplicates is resolved in linear time. Unmatched members are
compared with all other members in tiles (block pairs) of bounded size, and each tile emits only edges that merge
separate components. A group with too many unmatched members is oversized, and is first split by a prefix filter.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    run_sums,
    flatten_list_array,
)
from tillsight.llm.prefix_filter import find_candidate_groups
from tillsight.llm.sketches import SKETCH_BITS, SimilarityConfig, hamming_distances
from tillsight.llm.tasks import batch_by_size
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage, stage_result

# A tile compares two blocks, each limited to roughly this many members or this many shingles.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1_000_000
# A group is oversized if more than this many sketches, or this many full shingle sets, do not match its leader's.
MAX_LOOSE_SKETCHES = 4096
MAX_LOOSE_SETS = 1024

_MAX_UNSPLIT_MEMBERS = 64


def find_spanning_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges ``a``-``b`` that yield the same connected components as all similar pairs within groups would.

    Each member has a ``group``, a ``node``, a ``centrality`` (the highest is the leader), ``n_shingles`` and a
    ``sketch``. If ``shingles`` is also present, similarity is exact; otherwise it is estimated from size and sketch.
    Splitting an oversized group requires the shingles, so without them all its members are treated as similar.
    """
    compared = _compare_to_leaders(members, similarity)
    is_exact = "shingles" in members.columns
    unmatched_counts = (
        compared.filter("NOT follows").groupBy("group").agg(count("*").alias("crowd"))
    )
    oversized_groups = stage(
        unmatched_counts.filter(
            col("crowd") > (MAX_LOOSE_SETS if is_exact else MAX_LOOSE_SKETCHES)
        )
    )
    if oversized_groups.isEmpty():
        return _build_edges(compared, similarity)

    flagged = skew_aware_left_join(
        compared, oversized_groups, "group", spread_by="node"
    )
    edges = _build_edges(flagged.filter("crowd IS NULL").drop("crowd"), similarity)
    oversized_members = flagged.filter("crowd IS NOT NULL")
    if not is_exact:
        return edges.union(oversized_members.select("node", "leader"))
    shingle_sets = oversized_members.select("node", "n_shingles", "sketch", "shingles")
    subgroups = stage_result(
        members.sparkSession, lambda: find_candidate_groups(shingle_sets, similarity)
    )
    subgroup_edges = _build_edges(
        _compare_to_leaders(shingle_sets.join(subgroups, "node"), similarity),
        similarity,
    )
    return edges.union(
        oversized_members.filter("follows").select("node", "leader")
    ).union(subgroup_edges)


def _compare_to_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each non-leader member with its ``leader`` and whether it matches that leader (``follows``)."""
    members = stage(members)
    leader = F.max(struct("centrality", *members.drop("group", "centrality").columns))
    with_leader = skew_aware_left_join(
        members,
        stage(members.groupBy("group").agg(leader.alias("leader"))),
        "group",
        spread_by="node",
    )
    matches_leader = _is_similar_to_leader(similarity, "shingles" in members.columns)
    result_columns = {"follows": matches_leader, "leader": col("leader.node")}
    return stage(with_leader.filter("node <> leader.node").withColumns(result_columns))


def _build_edges(compared: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for tile in _regroup_batches_by_tile(batches)
            for edge in _find_tile_edges(tile, similarity)
        )
        for edge_batch in batch_by_size(edges, len, 100_000):
            yield pa.record_batch(list(np.array(edge_batch).T), ["a", "b"])

    tiles = (
        _assign_tiles(compared.drop("leader", "centrality"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    follower_edges = compared.filter("follows").selectExpr("node AS a", "leader AS b")
    return follower_edges.union(tiles.mapInArrow(compare_tiles, "a long, b long"))


def _is_similar_to_leader(similarity: SimilarityConfig, is_exact: bool) -> Column:
    sizes = col("n_shingles"), col("leader.n_shingles")
    differing_bits = (
        col("sketch")[word].bitwiseXOR(col("leader.sketch")[word])
        for word in range(SKETCH_BITS // 64)
    )
    is_candidate = (100 * least(*sizes) >= similarity.percent * greatest(*sizes)) & (
        sum(map(bit_count, differing_bits)) <= similarity.max_sketch_distance
    )
    if not is_exact:
        return is_candidate
    overlap = size(array_intersect("shingles", "leader.shingles")).cast("long")
    return is_candidate & (100 * overlap >= similarity.percent * (sum(sizes) - overlap))


def _assign_tiles(compared: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` of its ``block``. Each block pair has a tile, unless both hold followers."""
    shingle_count = col("n_shingles") if "shingles" in compared.columns else lit(0)
    block_conditions = {"loose_blocks": ~col("follows"), "led_blocks": col("follows")}
    block_counts = [
        _block_count(condition, shingle_count).alias(name)
        for name, condition in block_conditions.items()
    ]
    group_sizes = compared.groupBy("group").agg(
        *block_counts, count("*").alias("members")
    )
    unresolved_groups = stage(
        group_sizes.filter("loose_blocks > 0 AND members > 1").drop("members")
    )

    unmatched_blocks = col("loose_blocks")
    follower_blocks = col("led_blocks")
    node_hash = xxhash64("node")
    block = when(
        col("follows"), unmatched_blocks + pmod(node_hash, follower_blocks)
    ).otherwise(pmod(node_hash, unmatched_blocks))
    partners = sequence(
        lit(0).cast("long"),
        when(col("follows"), unmatched_blocks).otherwise(
            unmatched_blocks + follower_blocks
        )
        - 1,
    )
    with_block = (
        skew_aware_left_join(compared, unresolved_groups, "group", spread_by="node")
        .filter(unmatched_blocks.isNotNull())
        .withColumn("block", block)
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        with_block.withColumn("partner", explode(partners))
        .withColumn("tile", tile)
        .drop("group", *block_conditions)
    )


def _block_count(condition: Column, shingles: Column) -> Column:
    """Return the number of blocks needed for the members that satisfy ``condition``.

    Block size grows with the square root of the member count, so a medium group is spread over many tasks
    and a very large one is replicated fewer times.
    """
    member_count = count_if(condition)
    block_size = least(
        greatest(2 * sqrt(member_count), lit(_MAX_UNSPLIT_MEMBERS)), lit(BLOCK_MEMBERS)
    )
    return ceil(
        greatest(
            member_count / block_size, F.sum(when(condition, shingles)) / BLOCK_SHINGLES
        )
    )


def _regroup_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        (batch["tile"][start].as_py(), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()))
    )
    for _, tile_slices in groupby(slices, itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in tile_slices])


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges from each member of the lower block to similar, not yet connected members of the higher block."""
    nodes, sizes, block, partner = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "block", "partner")
    )
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    max_distance = similarity.max_sketch_distance
    shingle_sets = (
        flatten_list_array(tile["shingles"])
        if "shingles" in tile.schema.names
        else None
    )
    component = np.where(
        tile["follows"].to_numpy(zero_copy_only=False), -1, np.arange(len(tile))
    )
    is_pending = block >= partner
    for member in np.flatnonzero(block <= partner):
        is_pending[member] = False
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[member]
        ) >= similarity.percent * np.maximum(sizes, sizes[member])
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (component != component[member])
        )
        candidates = candidates[
            hamming_distances(sketches[member], sketches[candidates]) <= max_distance
        ]
        if shingle_sets and len(candidates):
            overlap = _count_shared_shingles(*shingle_sets, member, candidates)
            candidates = candidates[
                100 * overlap
                >= similarity.percent * (sizes[member] + sizes[candidates] - overlap)
            ]
        if len(candidates):
            matched_components, first_indices = np.unique(
                component[candidates], return_index=True
            )
            yield from (
                (nodes[member], node) for node in nodes[candidates[first_indices]]
            )
            component[np.isin(component, matched_components)] = component[member]


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, member: int, candidates: np.ndarray
) -> np.ndarray:
    member_shingles = shingles[offsets[member] : offsets[member + 1]]
    sizes = offsets[candidates + 1] - offsets[candidates]
    candidate_shingles = shingles[concat_ranges(offsets[candidates], sizes)]
    return run_sums(
        member_shingles.take(
            np.searchsorted(member_shingles, candidate_shingles), mode="clip"
        )
        == candidate_shingles,
        sizes_to_offsets(sizes),
    )

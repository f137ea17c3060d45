"""Verify sets that share a signature without enumerating every pair in long posting lists.

Each set is assigned to a *group* whose leader is the lowest-novelty set it shares a signature with.
Sets that match their leader are already connected, so finding components does not require comparing
them with each other. For the remaining candidates in a posting list, group members are split into
blocks of bounded size. Each pair of blocks is a *tile*, which a task compares by matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.ragged import RaggedArray, run_start_mask
from tablewright.llm.similarity.sets import SimilarityConfig
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import stage

# Approximate block size in shingles, including a fixed overhead per set for its matrix row.
BLOCK_SHINGLES = 1 << 18
_SET_OVERHEAD = 256
_COLUMNS_PER_PRODUCT = 2048


def build_posting_lists(signatures_df: DataFrame) -> DataFrame:
    """Stage the entries of posting lists that can yield a pair, each with its list's ``leader``."""
    list_leaders_df = (
        signatures_df.groupBy("signature")
        .agg(
            F.min(F.struct("novelty", "row")).alias("leader"),
            ((F.count("*") > 1) & F.bool_or("probes") & F.bool_or("indexed")).alias(
                "yields"
            ),
        )
        .where("yields")
    )
    postings_df = join_lookup(
        signatures_df, stage(list_leaders_df.drop("yields")), "signature"
    )
    return stage(postings_df.select("signature", "row", "size", "indexed", "leader"))


def assign_leaders(postings_df: DataFrame) -> DataFrame:
    """Assign each set the lowest-novelty ``leader`` across its posting lists."""
    return postings_df.groupBy("row").agg(F.min("leader")["row"].alias("leader"))


def compare_with_leaders(
    leaders_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a ``linked`` flag that is true if the set matches its leader or is its own leader."""
    leader_sets_df = sets_df.select(
        *named(leader=F.col("row"), n=F.col("size"), theirs=F.col("shared"))
    )
    pairs_df = join_lookup(leaders_df, leader_sets_df, "leader").join(sets_df, "row")
    overlap = F.size(F.array_intersect("shared", "theirs")).cast("bigint")
    is_similar = config.links(overlap, F.col("size"), F.col("n"))
    is_linked = (F.col("row") == F.col("leader")) | is_similar
    return pairs_df.select("row", "leader", is_linked.alias("linked"))


def compare_in_tiles(
    postings_df: DataFrame,
    groups_df: DataFrame,
    sets_df: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
) -> DataFrame:
    """Return ``(row, other)`` edges: all matches if ``every_link``, else enough to keep connectivity."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        row_keys = tile["row"].to_numpy()
        sizes = tile["size"].to_numpy()
        overlaps = _intersections(RaggedArray.of_lists(tile["shared"].combine_chunks()))
        adjacency = config.links(overlaps, sizes[:, None], sizes)
        src, dst = np.nonzero(adjacency) if every_link else _spanning_pairs(adjacency)
        is_pair = row_keys[src] < row_keys[dst] if every_link else src != dst
        return pa.table(
            {"row": row_keys[src[is_pair]], "other": row_keys[dst[is_pair]]}
        )

    tile_members_df = _assign_tiles(
        _find_candidate_groups(postings_df, groups_df, config)
    ).join(sets_df.drop("novelty"), "row")
    return tile_members_df.groupBy("tile").applyInArrow(
        compare_tile, "row bigint, other bigint"
    )


def _find_candidate_groups(
    postings_df: DataFrame, groups_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Stage each set with its ``group`` and every ``other`` group that may contain a match."""
    group_postings_df = postings_df.drop("leader").join(
        groups_df.select("row", F.struct("leader", "linked").alias("group")), "row"
    )
    group_stats_df = group_postings_df.groupBy(
        "signature", F.col("group").alias("other")
    ).agg(
        F.count("*").alias("n_members"),
        *named(
            smallest=F.min("size"),
            largest=F.max("size"),
            any_indexed=F.bool_or("indexed"),
        ),
    )
    needs_self_join = ~F.col("group.linked") & (F.col("n_members") > 1)
    needs_comparison = (F.col("group") != F.col("other")) | needs_self_join
    passes_size_filter = (config.least_overlap(F.col("size")) <= F.col("largest")) & (
        config.least_overlap(F.col("smallest")) <= F.col("size")
    )
    joined_df = join_lookup(group_postings_df, stage(group_stats_df), "signature")
    candidates_df = joined_df.where(
        needs_comparison
        & passes_size_filter
        & (F.col("indexed") | F.col("any_indexed"))
    )
    return stage(candidates_df.select("row", "size", "group", "other").distinct())


def _assign_tiles(candidates_df: DataFrame) -> DataFrame:
    """Assign each ``row`` to every ``tile`` pairing its block with a block of a candidate group."""
    total_weight = F.sum(F.col("size") + _SET_OVERHEAD)
    join_keys = ["group", "other"]
    block_counts_df = candidates_df.groupBy(join_keys).agg(
        F.ceil(total_weight / BLOCK_SHINGLES).alias("n_blocks")
    )
    other_counts_df = block_counts_df.toDF("other", "group", "n_other_blocks")
    with_counts_df = join_lookup(
        candidates_df,
        stage(block_counts_df.join(other_counts_df, join_keys)),
        join_keys,
    )
    other_blocks = F.sequence(F.lit(0), F.col("n_other_blocks") - 1)
    block_pairs_df = with_counts_df.withColumn("facing", F.explode(other_blocks))
    # A hash collision between tiles only adds comparisons; it never drops a pair.
    block_id = F.xxhash64("group", F.pmod(F.xxhash64("row"), "n_blocks"))
    other_block_id = F.xxhash64("other", "facing")
    tile_id = F.xxhash64(
        F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
    )
    return block_pairs_df.select("row", tile_id.alias("tile"))


def _intersections(sets: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes, counting only shingles in two or more of the tile's sets."""
    sort_order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[sort_order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = sets.owners()[sort_order[is_shared]]
    col_indices = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(sets.lengths),) * 2, np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(col_indices // _COLUMNS_PER_PRODUCT))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(col_indices)]):
        chunk_cols = col_indices[start:end] % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(counts), chunk_cols[-1] + 1), np.float32)
        incidence[set_indices[start:end], chunk_cols] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _spanning_pairs(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node with the first node of its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return np.arange(len(adjacency)), roots

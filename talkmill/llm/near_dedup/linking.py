"""Find connected components within candidate groups without materializing all pairs.

Work is partitioned into *tiles* of bounded weight. Each tile is searched breadth-first: a node is
compared only with unvisited nodes, and at most one edge is emitted per node.

A group that fits in one tile takes a single pass. An oversized group is partitioned twice with
different hash salts, which connects its dense core. The *unlinked* nodes, those outside its
largest component, are then compared with each other and with that component, tile by tile. This
preserves connectivity at any group size, and a very large group of duplicates costs little more
than a scan.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import StagingArea, map_groups
from talkmill.llm.near_dedup.minhash import PairTest
from talkmill.operators.components import connected_components

Criterion = Callable[[pa.Table], PairTest]


def find_connected_components(
    members: DataFrame, criterion: Criterion, tile_weight: int
) -> DataFrame:
    """Connect the pairs in each group that satisfy `criterion`, and merge components across groups.

    `members` is scanned several times and must contain ``group``, ``node``, ``weight`` and any
    columns that `criterion` reads. The result maps each ``node`` to ``component``, the smallest
    node ID in its connected component. Component roots and isolated nodes are omitted.
    """
    with StagingArea() as staging:
        group_weights_df = members.groupBy("group").agg(F.sum("weight").alias("total"))
        oversized_groups_df = staging.keep(
            group_weights_df.filter(col("total") > tile_weight)
        )

        def stage_edges(tiled_df: DataFrame) -> DataFrame:
            return staging.keep(
                _find_tile_edges(tiled_df, members.columns, criterion, tile_weight)
            )

        if oversized_groups_df.isEmpty():
            group_tiles_df = members.withColumns(
                {"tile": xxhash64("group"), "reached": lit(False)}
            )
            return connected_components(
                stage_edges(group_tiles_df), "node", "component"
            )
        initial_tiles_df = _assign_initial_tiles(
            members.join(oversized_groups_df, "group", "left"), tile_weight
        )
        components_df = connected_components(
            stage_edges(initial_tiles_df), "node", "component"
        )
        labelled_df = members.join(oversized_groups_df, "group", "left_semi").join(
            components_df, "node", "left"
        )
        labelled_df = staging.keep(
            labelled_df.withColumn("component", coalesce("component", "node"))
        )
        block_plan_df = staging.keep(_plan_unlinked_blocks(labelled_df, tile_weight))
        missed_edges_df = stage_edges(
            _assign_unlinked_tiles(labelled_df.join(block_plan_df, "group"))
        )
        return connected_components(
            components_df.unionByName(missed_edges_df), "node", "component"
        )


def _assign_initial_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    n_blocks = ceil(col("total") / tile_weight)
    salted_tiles = [
        xxhash64("group", lit(salt), _hash_to_block(n_blocks, salt))
        for salt in range(2)
    ]
    tiles = when(n_blocks.isNull(), array(xxhash64("group"))).otherwise(
        array(*salted_tiles)
    )
    return members.withColumn("tile", explode(tiles)).withColumn("reached", lit(False))


def _plan_unlinked_blocks(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return each group's largest component and the block counts for it and the unlinked nodes.

    Groups without unlinked nodes are omitted.
    """
    return (
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("component", struct("weight", "component")).alias("core"),
            ceil(F.max("weight") / tile_weight).alias("core_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )


def _assign_unlinked_tiles(members: DataFrame) -> DataFrame:
    """Pair each unlinked block with every other block in a tile. Core blocks are numbered last."""
    in_core = col("component") == col("core")
    n_unlinked_blocks = col("stray_blocks")
    n_core_blocks = col("core_blocks")
    block = when(in_core, n_unlinked_blocks + _hash_to_block(n_core_blocks)).otherwise(
        _hash_to_block(n_unlinked_blocks)
    )
    last_block = (
        when(in_core, n_unlinked_blocks).otherwise(n_unlinked_blocks + n_core_blocks)
        - 1
    )
    other_block = col("other")
    tile = xxhash64("group", least(block, other_block), greatest(block, other_block))
    return (
        members.withColumn("other", explode(sequence(lit(0), last_block)))
        .filter(block != other_block)
        .withColumns({"tile": tile, "reached": in_core})
    )


def _hash_to_block(n_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("node", lit(salt)), n_blocks)


def _find_tile_edges(
    tiled_df: DataFrame, columns: list[str], criterion: Criterion, tile_weight: int
) -> DataFrame:
    """Find edges in each tile. Most tiles are small, so they are shuffled and searched in bins."""
    total_weight = tiled_df.agg(F.sum("weight")).first()[0] or 1
    n_bins = lit(math.ceil(total_weight / tile_weight))
    binned_df = tiled_df.select(
        *columns, "tile", "reached", pmod("tile", n_bins).alias("bin")
    )
    search = partial(_search_tiles, criterion)
    return map_groups(
        binned_df.drop("group", "weight"), ["bin"], search, "node long, component long"
    )


def _search_tiles(criterion: Criterion, members: pa.Table) -> pa.Table:
    """Run a vectorized search over all tiles in a bin.

    Within a tile, members already marked ``reached`` are treated as one component.
    """
    sort_keys = [
        ("tile", "ascending"),
        ("reached", "descending"),
        ("node", "ascending"),
    ]
    members = members.sort_by(sort_keys)
    check_pairs = criterion(members)
    nodes = arrays.numbers(members["node"])
    reached = arrays.numbers(members["reached"])
    is_tile_start = arrays.is_run_start(arrays.numbers(members["tile"]))
    tiles = np.cumsum(is_tile_start) - 1
    pivot_by_tile = np.flatnonzero(is_tile_start)
    roots = np.where(reached, pivot_by_tile[tiles], np.arange(len(nodes)))
    frontier = np.flatnonzero(reached)
    unvisited = np.flatnonzero(~reached)
    while len(unvisited):
        # Each tile expands a frontier node, or starts a new component if its frontier is empty.
        pivot_by_tile[:] = -1
        first_unvisited = unvisited[arrays.is_run_start(tiles[unvisited])]
        pivot_by_tile[tiles[first_unvisited]] = first_unvisited
        frontier = frontier[pivot_by_tile[tiles[frontier]] >= 0]
        pivot_by_tile[tiles[frontier]] = frontier
        frontier = frontier[pivot_by_tile[tiles[frontier]] != frontier]
        unvisited = unvisited[pivot_by_tile[tiles[unvisited]] != unvisited]
        pivots = pivot_by_tile[tiles[unvisited]]
        is_match = check_pairs(pivots, unvisited)
        roots[unvisited[is_match]] = roots[pivots[is_match]]
        frontier = np.concatenate([frontier, unvisited[is_match]])
        unvisited = unvisited[~is_match]
    has_new_edge = ~reached & (nodes != nodes[roots])
    return pa.table(
        {"node": nodes[has_new_edge], "component": nodes[roots[has_new_edge]]}
    )

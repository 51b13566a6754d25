"""Block multiplication of the incidence matrix by its transpose: selecting candidate tiles and computing their links.

Each input row has a ``row`` ID, a set ``size``, a number of ``copies``, the ``shingles`` it shares with any other row
(rarest first), a ``prefix`` of those shingles and a blocking key, ``home``. Near-duplicates usually share a blocking
key, so building blocks from that key leaves little work outside the diagonal tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.scratch import Materializer
from basketwatch.llm.shingles import intersection_sizes
from basketwatch.operators.graphs import connected_components
from basketwatch.operators.skew import join_many_to_many, join_lookup

# Target number of rows per block. Blocks hold fewer rows if those have more than ROW_ENTRIES shingles each.
BLOCK_ROWS, ROW_ENTRIES = 1000, 500


def all_links(
    rows: DataFrame, percent: int, block_rows: int, store: Materializer
) -> DataFrame:
    """Return the number of ``links`` and a reachable ``root`` for each ``row``, once per tile where it has links."""
    matrix = _assign_blocks(
        rows, _find_skewed_homes(rows, block_rows, store)
    ).withColumn("team", F.col("block"))
    return store(
        _multiply(
            _route_to_own_block(matrix).unionByName(
                _replicate_to_candidate_blocks(matrix, percent, store)
            ),
            percent,
        )
    )


def spanning_links(
    rows: DataFrame, percent: int, block_rows: int, store: Materializer
) -> DataFrame:
    """Like :func:`all_links`, but skip tiles whose rows are already known to be connected.

    The number of tiles per blocking key is quadratic in its number of blocks. A first pass therefore multiplies each
    block only with the next one, which is enough to connect a cluster of near-duplicates. Each large component then
    becomes a block group (``team``), whose blocks are only multiplied with blocks outside the group.

    The smaller row of every link is a leader: a row with enough shared shingles to link with a row of its own size.
    Where leaders are a minority, they get dedicated blocks so that the other rows need fewer tiles to find them.
    """
    skewed_keys = _find_skewed_homes(rows, block_rows, store)
    if skewed_keys.isEmpty():
        return all_links(rows, percent, block_rows, store)
    is_leader = (100 + percent) * F.size("shingles").cast(
        "long"
    ) >= 2 * percent * F.col("size")
    skewed_rows = rows.join(skewed_keys, "home", "semi")
    keys_with_few_leaders = (
        skewed_rows.groupBy("home")
        .agg(F.avg(is_leader.cast("int")).alias("share"))
        .filter("share < 0.5")
    )
    leaders = (
        skewed_rows.filter(is_leader)
        .join(store(keys_with_few_leaders), "home", "semi")
        .withColumn("home", F.xxhash64("home"))
    )
    first_pass_rows = skewed_rows.unionByName(leaders)
    first_pass_rows = _assign_blocks(
        first_pass_rows, _find_skewed_homes(first_pass_rows, block_rows, store)
    )
    adjacent_blocks = F.explode(F.array_distinct(F.array(_block_id(-1), _block_id(1))))
    first_pass_links = store(
        _multiply(first_pass_rows.withColumn("other", adjacent_blocks), percent)
    )

    # Blocking keys are row IDs, so negative block group IDs cannot collide with them.
    components = connected_components(first_pass_links.select("row", "root")).toDF(
        "row", "component"
    )
    members = rows.join(components, "row").withColumn("home", -1 - F.col("component"))
    row_groups = members.join(
        _find_skewed_homes(members, block_rows, store), "home"
    ).select("row", F.col("home").alias("team"))
    new_blocking_key = F.when(
        F.isnotnull("team") | F.isnotnull("blocks"),
        F.xxhash64(F.coalesce("team", "home"), is_leader),
    )
    rows = rows.join(row_groups, "row", "left").join(skewed_keys, "home", "left")
    rows = store(
        rows.withColumn("home", new_blocking_key.otherwise(F.col("home"))).drop(
            "blocks"
        )
    )
    matrix = _assign_blocks(rows, _find_skewed_homes(rows, block_rows, store))
    diagonal_rows = _route_to_own_block(matrix.filter(F.isnull("team")))
    off_diagonal_rows = _replicate_to_candidate_blocks(
        matrix.withColumn("team", F.coalesce("team", "block")), percent, store
    )
    return first_pass_links.union(
        store(_multiply(diagonal_rows.unionByName(off_diagonal_rows), percent))
    )


def _find_skewed_homes(
    rows: DataFrame, block_rows: int, store: Materializer
) -> DataFrame:
    """Return the blocking keys (``home``) that need more than one block, with their number of ``blocks``."""
    total_entries = F.sum(F.greatest(F.size("shingles"), F.lit(ROW_ENTRIES)))
    block_counts = rows.groupBy("home").agg(
        F.ceil(total_entries / (block_rows * ROW_ENTRIES)).alias("blocks")
    )
    return store(block_counts.filter("blocks > 1"))


def _assign_blocks(rows: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    return rows.join(skewed_keys, "home", "left").withColumn("block", _block_id())


def _block_id(offset: int = 0) -> Column:
    """Return a row's block ID, optionally shifted cyclically by ``offset`` among the blocks of its blocking key."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    return F.xxhash64(
        "home", F.pmod(F.pmod(F.xxhash64("row"), num_blocks) + offset, num_blocks)
    )


def _route_to_own_block(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("other", F.col("block"))


def _replicate_to_candidate_blocks(
    matrix: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Replicate each row to every ``other`` block outside its block group that passes the prefix and size filters."""
    prefix_columns = _find_shared_prefix_columns(matrix, percent, store)
    group_bounds = prefix_columns.groupBy("shingle", "team").agg(
        *_size_bound_aggregates()
    )
    other_bounds = prefix_columns.withColumnsRenamed(
        {name: f"other_{name}" for name in ("team", "block", "size", "reach")}
    )
    candidate_blocks = (
        join_many_to_many(group_bounds, other_bounds, ["shingle"], "team")
        .filter((F.col("team") != F.col("other_team")) & _passes_size_filter())
        .groupBy("team", F.col("other_block").alias("other"))
        .agg(
            F.collect_list("shingle").alias("common"),
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
    )
    min_overlap = F.ceil(
        percent * (F.col("size") + F.col("other_size")) / (100 + percent)
    )
    probe_prefix = F.slice(
        "prefix",
        1,
        F.greatest(F.size("shingles") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    is_candidate = (F.col("size") <= F.col("other_reach")) & F.arrays_overlap(
        probe_prefix, "common"
    )
    return (
        matrix.join(candidate_blocks, "team")
        .filter(is_candidate)
        .select(*matrix.columns, "other")
    )


def _find_shared_prefix_columns(
    matrix: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return the prefix shingles (matrix columns) on which each block could match another block group.

    Each result includes the :func:`_size_bound_aggregates` of the block's rows for that shingle. A row's ``reach`` is
    the size of the largest set it can link with if that shingle is the first they have in common.
    """
    shared_count = F.size("shingles").cast("long").alias("shared")
    entries = matrix.select("team", "block", "size", shared_count, "prefix")
    entries = entries.select("*", F.posexplode("prefix").alias("place", "shingle"))
    max_match_size = F.floor(
        (100 + percent) * (F.col("shared") - F.col("place")) / percent
    ) - F.col("size")
    block_bounds = store(
        entries.withColumn("reach", max_match_size)
        .groupBy("shingle", "team", "block")
        .agg(*_size_bound_aggregates())
    )
    shingle_bounds = block_bounds.groupBy("shingle").agg(
        *_size_bound_aggregates("other_"),
        (F.min("team") < F.max("team")).alias("are_teams"),
    )
    candidates = join_lookup(
        block_bounds, shingle_bounds.filter("are_teams"), ["shingle"]
    ).filter(_passes_size_filter())
    return store(candidates.select(*block_bounds.columns))


def _size_bound_aggregates(alias_prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the minimum ``size`` and the maximum ``reach``."""
    return [
        F.min("size").alias(f"{alias_prefix}size"),
        F.max("reach").alias(f"{alias_prefix}reach"),
    ]


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("other_reach")) & (
        F.col("other_size") <= F.col("reach")
    )


def _multiply(visits: DataFrame, percent: int) -> DataFrame:
    """Group rows into tiles by their unordered (``block``, ``other``) pair and compute the links in each tile."""
    tile_keys = {
        "block_a": F.least("block", "other"),
        "block_b": F.greatest("block", "other"),
    }
    tiles = (
        visits.withColumns(tile_keys)
        .select(*tile_keys, "block", "row", "size", "copies", "shingles")
        .groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, percent), "row long, root long, links long"
    )


def _find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """For each row with links in the tile, return its number of linked documents and smallest reachable row ID."""
    block, block_a, block_b, rows, sizes, copies = (
        tile[name].to_numpy()
        for name in ("block", "block_a", "block_b", "row", "size", "copies")
    )
    left = np.flatnonzero(block == block_a)
    right = np.flatnonzero(block == block_b)
    sets = tile["shingles"]
    overlaps = intersection_sizes(
        sets.take(left).combine_chunks(), sets.take(right).combine_chunks()
    )
    is_link = (100 + percent) * overlaps >= percent * (sizes[left, None] + sizes[right])
    roots = rows.copy()
    link_counts = np.zeros_like(rows)
    roots[left], roots[right] = _propagate_min_labels(is_link, rows[left], rows[right])
    is_link &= left[:, None] != right
    link_counts[left], link_counts[right] = (
        is_link @ copies[right],
        copies[left] @ is_link,
    )
    return pa.table(
        {
            "row": rows[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _propagate_min_labels(
    is_link: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label along the edges of a bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(is_link, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        new_left = np.minimum(
            left, np.where(is_link, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left

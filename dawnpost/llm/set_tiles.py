"""Exact similarity joins within cells of shingle sets, computed in tiles of bounded size.

A small cell is a single tile. A larger one is partitioned into blocks, and each tile is a pair of
blocks. Two kinds of members get separate blocks, because pairs of the same kind need no comparison:

- members of the cell's largest component, which are already connected (`_JOINED`);
- members with so many shingles unique to their component that no two of them can be similar
  (`_ALOOF`). This is typical of documents generated from the same template.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from dawnpost.llm.arrays import TextArray
from dawnpost.llm.frames import stage
from dawnpost.llm.minhash import ShingleSets, spanning_edges
from dawnpost.skew import join_aggregated

# The low bits of a block id flag its kind. Blocks that share a flag are never paired in a tile.
_JOINED, _ALOOF = 1, 2
_KINDS = 4
# Number of salts for the member-to-cell join. The salts a cell uses fit in one 64-bit mask.
_SALT_BUCKETS = 64


@dataclass(frozen=True)
class TilingConfig:
    """Tiling limits: a block holds about `block_shingles` shingles or `block_nodes` sets.

    In cells with more than `screen_blocks` blocks, members are prefiltered by their shared shingle
    count before tiling. None of these settings affects the result.
    """

    block_shingles: int = 1 << 19
    block_nodes: int = 1024
    screen_blocks: int = 6


def find_verified_edges(
    members: DataFrame, sets: DataFrame, min_percent: int, tiling: TilingConfig
) -> DataFrame:
    """Return edges (`node`, `neighbour`) between components with similar sets in the same cell.

    `members` has columns `cell`, `node`, `component` and `n_shingles`, and `sets` has the
    `shingles` of each `node`. Each tile emits at most one edge per member.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile_sets = ShingleSets.unpack(TextArray.of(tile["shingles"]))
        block = tile["block"].to_numpy()
        component = tile["component"].to_numpy()
        sides = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        left, right = tile_sets.similar(*sides, min_percent)
        edges = spanning_edges(component[left], component[right])
        return pa.table(list(edges), ["node", "neighbour"])

    tile_groups = tiles(members, sets, min_percent, tiling).groupBy(
        "cell", "low", "high"
    )
    return tile_groups.applyInArrow(verify_tile, "node long, neighbour long")


def tiles(
    members: DataFrame, sets: DataFrame, min_percent: int, tiling: TilingConfig
) -> DataFrame:
    """Return one row per member for each tile (`low`, `high`) that includes its `block`."""
    weight = col("n_shingles") / tiling.block_shingles + 1 / tiling.block_nodes
    members = members.withColumn(
        "salt", _bit_mask(pmod(F.hash("node"), lit(_SALT_BUCKETS)))
    )
    salts = bit_or("salt").alias("salt")
    weights = members.groupBy("cell", "component").agg(
        salts, F.sum(weight).alias("weight")
    )
    cells = weights.groupBy("cell").agg(
        salts,
        count("*").alias("components"),
        F.sum("weight").alias("total"),
        max_by("component", struct("weight", "component")).alias("largest"),
    )
    cells = stage(cells.where(col("components") > 1))
    is_connected = (col("total") > 1) & (col("component") == col("largest"))
    members = _salted_join_cells(members, cells).withColumn(
        "kind", is_connected.cast("int") * _JOINED
    )
    is_oversized = col("total") > tiling.screen_blocks
    if not cells.where(is_oversized).isEmpty():
        prefiltered = _prefilter_members(members.where(is_oversized), sets, min_percent)
        members = members.where(~is_oversized).unionByName(prefiltered)

    block_counts = members.groupBy("cell", "kind").agg(
        salts, ceil(F.sum(weight)).alias("count")
    )
    ids = sequence("kind", col("count") * _KINDS - 1, lit(_KINDS))
    layout = block_counts.groupBy("cell").agg(
        salts, flatten(collect_list(ids)).alias("blocks")
    )

    kind = col("kind")
    same_kind = F.filter("blocks", lambda block: block % _KINDS == kind)
    partner_blocks = F.filter("blocks", lambda block: block.bitwiseAND(kind) == 0)
    return (
        _salted_join_cells(members, stage(layout))
        .withColumn(
            "block", same_kind[pmod(xxhash64("node"), size(same_kind)).cast("int")]
        )
        .select("cell", "node", "component", "block", partner_blocks.alias("partners"))
        .join(sets, "node")
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("cell", "low", "high", "block", "component", "shingles")
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _salted_join_cells(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Join members to cells, replicating each cell row once per set bit of its `salt` mask."""
    bits = array(*(_bit_mask(lit(position)) for position in range(_SALT_BUCKETS)))
    used_salts = F.filter(bits, lambda bit: bit.bitwiseAND(col("salt")) != 0)
    # Force a sort-merge join: Spark would decide whether to broadcast from the pre-explode size.
    salted_cells = cells.withColumn("salt", explode(used_salts)).hint("merge")
    return members.join(salted_cells, ["cell", "salt"])


def _prefilter_members(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members with no possible match; flag those that cannot match each other as `_ALOOF`."""
    nodes = members.select("node", "component").distinct().join(sets, "node")
    exploded = stage(
        nodes.mapInArrow(_explode_shingles, "node long, component long, shingle long")
    )
    is_shared = F.min("component") != F.max("component")
    shared = (
        exploded.groupBy("shingle").agg(is_shared.alias("is_shared")).where("is_shared")
    )
    counts = (
        join_aggregated(exploded, shared, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    n_shared = col("count")
    n_unshared = col("n_shingles") - col("count")

    def can_meet_threshold(n_other_unshared: Column | int) -> Column:
        return 100 * n_shared >= min_percent * (
            n_shared + n_unshared + n_other_unshared
        )

    return (
        members.join(stage(counts), "node")
        .where(can_meet_threshold(0))
        .withColumn(
            "kind",
            col("kind") + when(can_meet_threshold(n_unshared), 0).otherwise(_ALOOF),
        )
        .drop("count")
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ShingleSets.unpack(TextArray.of(batch["shingles"]))
        exploded = batch.drop_columns("shingles").take(
            np.repeat(np.arange(len(batch)), sets.sizes)
        )
        yield exploded.append_column("shingle", pa.array(sets.hashes.view(np.int64)))

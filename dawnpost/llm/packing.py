"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous steps.

A gap is a sequence's remaining capacity. Each step sweeps over gaps and pending pieces in
descending size order. Gaps are pushed onto a stack and each piece pops the top one, which is its
successor: the smallest available gap that fits it. When pieces compete for a gap, the first by rank
gets it and the next gets the following gap. The gaps are then reduced and re-sorted.

The sweep is not executed row by row. A row's stack height is derived from its rank within its size
and the row counts per size, and a piece is matched to the preceding row at the same height, which
is its gap. The driver collects only those counts: one per size up to the capacity, plus one per
sort task.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from dawnpost.llm.arrays import sizes_to_offsets
from dawnpost.llm.frames import attach, stage, unique_column_name

# Pieces this many times shorter than the longest are deferred to later steps to fill leftover gaps.
_LENGTH_RATIO = 4
_ROWS_PER_RANGE = 100_000
# monotonically_increasing_id stores the row position in this many low bits, the partition ID above.
_POSITION_BITS = 33


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` by packing rows on `length`, aiming for the fewest sequences.

    Pieces in a sequence are contiguous from offset 0 and never exceed `capacity` in total. Every
    row is assigned once, including duplicates; ties on length are broken by input order. Rows whose
    length is null or not between 1 and `capacity` get null in both columns. Empty input gives empty
    output. Existing `sequence_id` and `offset` columns are overwritten; all others pass through.
    """
    id_col = unique_column_name(pieces, "_item")
    placement_col = unique_column_name(pieces, "_place")
    pieces = stage(pieces.withColumn(id_col, monotonically_increasing_id()))
    sizes_df = pieces.select(
        col(id_col).alias("id"), col("length").cast("long").alias("size")
    )
    items = _RankedBySize.of(
        sizes_df.where(col("size").between(1, capacity)), pieces.count(), capacity
    )

    gaps = _RankedBySize(items.rows.limit(0), np.zeros_like(items.counts))
    placed_counts = np.zeros_like(items.counts)
    num_sequences = 0
    placement_dfs = [
        pieces.sparkSession.range(0).selectExpr(
            "id", "id AS sequence_id", "id AS offset"
        )
    ]
    while (pending_counts := items.counts - placed_counts).any():
        pending_counts[: np.flatnonzero(pending_counts)[-1] // _LENGTH_RATIO + 1] = 0
        num_new = min_additional_sequences(pending_counts, gaps.counts)
        gaps = gaps.with_empty_sequences(num_sequences, num_new)
        num_sequences = num_sequences + num_new
        sweep = Sweep.of(pending_counts, gaps.counts)
        filled_df = stage(
            _fill_gaps(_match(items, placed_counts, gaps, sweep), sweep.rows, capacity)
        )
        placement_dfs.append(
            filled_df.where("is_piece").select("id", "sequence_id", "offset")
        )
        placed_counts = placed_counts + sweep.served
        if len(pending_lengths := np.flatnonzero(items.counts - placed_counts)):
            usable_gaps_df = filled_df.where(
                ~col("is_piece") & (col("left") >= int(pending_lengths[0]))
            )
            usable_gaps_df = usable_gaps_df.select("id", col("left").alias("size"))
            gaps = _RankedBySize.of(usable_gaps_df, gaps.counts.sum(), capacity)

    placements_df = reduce(DataFrame.union, placement_dfs).select(
        col("id").alias(id_col), struct("sequence_id", "offset").alias(placement_col)
    )
    return attach(pieces.join(placements_df, id_col, "left"), col(placement_col)).drop(
        id_col, placement_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ordered `ids`, `doc_ids`, `lengths`.

    Pieces with a null `sequence_id` are dropped; null or duplicate document IDs are preserved.
    Other columns are ignored, and empty input gives empty output.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    grouped_df = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
    )
    return grouped_df.select(
        "sequence_id",
        F.reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def min_additional_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    Pieces of at least a given length must fit in gaps of at least that size, by volume and count.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(len(pending_counts))
    lower_bound = -(
        _reverse_cumsum((gap_counts - pending_counts) * sizes).min() // capacity
    )
    cumulative_pieces = _reverse_cumsum(pending_counts)
    cumulative_gaps = _reverse_cumsum(gap_counts)
    for length in np.flatnonzero(pending_counts):
        spare_slots = cumulative_gaps[length::length].sum() - cumulative_pieces[length]
        lower_bound = max(lower_bound, -(spare_slots // (capacity // length)))
    return max(0, int(lower_bound))


@dataclass(frozen=True)
class Sweep:
    """Plan for one packing step, as arrays indexed by size.

    `seats` is the number of slots per gap, `height` the stack height after pushing the gaps of that
    size, and `served` the number of pieces assigned. A gap has one slot for each time the longest
    pending piece fits in it, and at least one, so short pieces fill a sequence in a few steps.
    """

    seats: np.ndarray
    height: np.ndarray
    served: np.ndarray
    rows: int

    @classmethod
    def of(cls, pending_counts: np.ndarray, gap_counts: np.ndarray) -> Self:
        max_slots = np.arange(len(gap_counts)) // np.flatnonzero(pending_counts)[-1]
        slot_limit = 1
        while (
            slot_limit < max_slots[-1]
            and np.minimum(max_slots, slot_limit) @ gap_counts < pending_counts.sum()
        ):
            slot_limit *= 2
        slots = np.clip(max_slots, 1, slot_limit)
        net_slots = np.append(_reverse_cumsum(slots * gap_counts - pending_counts), 0)
        free_slots = net_slots - np.minimum.accumulate(net_slots[::-1])[::-1]
        height = free_slots[1:] + slots * gap_counts
        assigned_counts = height - free_slots[:-1]
        return cls(
            slots,
            height,
            assigned_counts,
            int(slots @ gap_counts + assigned_counts.sum()),
        )


@dataclass(frozen=True)
class _RankedBySize:
    """Rows of `id`, `size` and zero-based `rank` within each size, plus the row counts by size."""

    rows: DataFrame
    counts: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, max_rows: int, capacity: int) -> Self:
        """Rank rows using range partitioning, which spreads even a single size over many tasks."""
        sorted_df = rows.repartitionByRange(
            _num_range_partitions(max_rows), "size", "id"
        )
        sorted_df = sorted_df.sortWithinPartitions("size", "id")
        sorted_df = stage(sorted_df.withColumn("place", monotonically_increasing_id()))
        partition_id = shiftright("place", _POSITION_BITS)
        count_rows = sorted_df.groupBy(partition_id, "size").count().collect()
        partition_ids, sizes, group_counts = (
            np.array(count_rows, np.int64).reshape(-1, 3).T
        )
        counts = np.bincount(sizes, group_counts, capacity + 1).astype(np.int64)
        partition_offsets = sizes_to_offsets(
            np.bincount(partition_ids, group_counts).astype(np.int64)
        )
        position = _lookup_by_index(partition_offsets, partition_id) + col("place") % (
            1 << _POSITION_BITS
        )
        rank = position - _lookup_by_index(sizes_to_offsets(counts), col("size"))
        return cls(sorted_df.select("id", "size", rank.alias("rank")), counts)

    def with_empty_sequences(self, first_id: int, number: int) -> Self:
        new_gaps_df = self.rows.sparkSession.range(
            0, number, numPartitions=_num_range_partitions(number)
        ).select(
            col("id") + first_id,
            lit(len(self.counts) - 1),
            col("id") + int(self.counts[-1]),
        )
        counts = np.append(self.counts[:-1], self.counts[-1] + number)
        return type(self)(self.rows.union(new_gaps_df), counts)


def _match(
    items: _RankedBySize, placed_counts: np.ndarray, gaps: _RankedBySize, sweep: Sweep
) -> DataFrame:
    """Return all gaps and the pieces assigned in this step, with `sequence_id` and `gap` size."""
    size, is_piece = col("size"), col("is_piece")
    num_slots = _lookup_by_index(sweep.seats, size)
    slots_df = gaps.rows.withColumn(
        "seat", explode(sequence(lit(0), num_slots - 1))
    ).withColumns(
        {"turn": col("rank") * num_slots + col("seat"), "is_piece": lit(False)}
    )
    pieces_df = items.rows.withColumns(
        {
            "seat": lit(0),
            "turn": col("rank") - _lookup_by_index(placed_counts, size),
            "is_piece": lit(True),
        }
    ).where((col("turn") >= 0) & (col("turn") < _lookup_by_index(sweep.served, size)))

    height_window = Window.partitionBy("height").orderBy(size.desc(), is_piece)

    def get_gap_value(column: str) -> Column:
        return when(is_piece, lag(column).over(height_window)).otherwise(col(column))

    return (
        slots_df.unionByName(pieces_df)
        .withColumn("height", _lookup_by_index(sweep.height, size) - col("turn"))
        .repartition(_num_range_partitions(sweep.rows), "height")
        .withColumns({"sequence_id": get_gap_value("id"), "gap": get_gap_value("size")})
        .where(col("seat") == 0)
    )


def _fill_gaps(matched_df: DataFrame, max_rows: int, capacity: int) -> DataFrame:
    """Compute each piece's `offset` and each gap's remaining capacity (`left`)."""
    piece_size = when(col("is_piece"), col("size")).otherwise(0)
    # The gap row sorts last, so its running total includes every piece assigned to it.
    sequence_window = Window.partitionBy("sequence_id").orderBy(piece_size.desc(), "id")
    remaining = col("gap") - F.sum(piece_size).over(sequence_window)
    offset = capacity - col("left") - piece_size
    return (
        matched_df.repartition(_num_range_partitions(max_rows), "sequence_id")
        .withColumn("left", remaining)
        .select("is_piece", "id", "sequence_id", "left", offset.alias("offset"))
    )


def _num_range_partitions(rows: int) -> int:
    return max(2, math.ceil(rows / _ROWS_PER_RANGE))


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    """Return suffix sums: for each size, the total over that size and all larger ones."""
    return np.cumsum(values[::-1])[::-1]


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    # Passing the lookup table as JSON builds the literal in one call instead of one per element.
    return from_json(lit(json.dumps(values.tolist())), "array<bigint>")[
        index.cast("int")
    ]

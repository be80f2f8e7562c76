"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and a row is assigned to the first one clockwise
from the hash of its key. A shard accepts rows up to its capacity, and overflow rows move clockwise
to the next shard with spare capacity. No shard can exceed its capacity, and adding a shard or a few
rows reassigns few rows beyond the necessary minimum.

Each round processes all unassigned rows together. They are range-partitioned and sorted by shard
and a secondary hash, which ranks the rows of a shard without moving the whole shard into one task.
Every round but the last fills at least one shard, and usually about half of the remaining ones.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from dawnpost import scratch
from dawnpost.llm.arrays import mix64
from dawnpost.llm.frames import configure_executors, stage

# The ring is broadcast to every executor, at 12 bytes per point.
MAX_RING_POINTS = 1 << 23


@dataclass(frozen=True)
class Ring:
    """A hash ring: the sorted `points` of the virtual nodes, and the shard that owns each."""

    points: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, shards: np.ndarray, virtual_nodes: int) -> Self:
        """Build a ring. A shard's points depend only on its id, not on the other shards."""
        shard_ids = np.repeat(shards, virtual_nodes).astype(np.uint64)
        node_ids = np.tile(np.arange(virtual_nodes, dtype=np.uint64), len(shards))
        points = mix64(shard_ids << 32 | node_ids).view(np.int64)
        order = np.argsort(points)
        return cls(points[order], shard_ids[order].astype(np.int32))

    def next_shards(self, positions: np.ndarray) -> np.ndarray:
        """Return the shard that owns the first point at or after each position, wrapping around."""
        return self.shards.take(np.searchsorted(self.points, positions), mode="wrap")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 1024,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows move when the table or `n_shards` changes. Slots are ordered by
    hash, so reading in slot order gives a pseudorandom row order. The result depends only on the
    keys, not on input order or partitioning, and texts may be null or very long.

    Rows with null or duplicate keys, including duplicate rows, are preserved. Their relative order
    is unspecified, and they overflow like any other rows. Existing `shard` and `slot` columns are
    overwritten; all others pass through. Empty input gives empty output, and with fewer rows than
    shards some shards are empty.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs 1 to {MAX_RING_POINTS} points, and slack at least 0"
        )
    configure_executors(docs.sparkSession)
    pending = staged_input = stage(
        docs.select(
            struct("*").alias("row"),
            xxhash64(key).alias("position"),
            monotonically_increasing_id().alias("arrival"),
        )
    )
    total_capacity = math.ceil(pending.count() * (1 + slack))
    capacities = total_capacity // n_shards + (
        np.arange(n_shards) < total_capacity % n_shards
    )

    loads = np.zeros(n_shards, np.int64)
    assigned_dfs = []
    while not assigned_dfs or (loads > capacities).any():
        loads = np.minimum(loads, capacities)
        ranked = _line_up(
            pending, Ring.of(np.flatnonzero(loads < capacities), virtual_nodes)
        )
        slotted, loads = _with_slots(ranked, loads, capacities)
        assigned_dfs.append(slotted.where(col("slot") < col("capacity")))
        pending = slotted.where(col("slot") >= col("capacity")).select(
            *staged_input.columns
        )
    scratch.release(staged_input)

    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return (
        reduce(DataFrame.union, assigned_dfs).select(row.alias("row")).select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _line_up(waiting: DataFrame, ring: Ring) -> DataFrame:
    """Add each row's candidate `shard`, partition id (`range`) and sequential `number` in it."""
    ring_bc = waiting.sparkSession.sparkContext.broadcast(ring)

    @arrow_udf("int")
    def next_shard(positions: pa.Array) -> pa.Array:
        return pa.array(ring_bc.value.next_shards(positions.to_numpy()))

    keys = ["shard", xxhash64("position"), "arrival"]
    id_cols = {"range": spark_partition_id(), "number": monotonically_increasing_id()}
    routed = waiting.withColumn("shard", next_shard("position"))
    return stage(
        routed.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(id_cols)
    )


def _with_slots(
    ranked: DataFrame, loads: np.ndarray, capacities: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a tentative `slot`, and the shard loads if every row were accepted.

    Collects one row per (`shard`, `range`) group, fewer than the partitions and shards combined.
    """
    group_stats = (
        ranked.groupBy("shard", "range").agg(F.min("number"), F.count("*")).collect()
    )
    loads, rows = loads.copy(), []
    for shard, partition_id, min_number, count in sorted(group_stats):
        rows.append([shard, partition_id, loads[shard] - min_number, capacities[shard]])
        loads[shard] += count
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    table = pa.table(list(columns), ["shard", "range", "shift", "capacity"])
    slot_offsets = broadcast(ranked.sparkSession.createDataFrame(table))
    joined = ranked.join(slot_offsets, ["shard", "range"])
    return joined.withColumn("slot", col("number") + col("shift")), loads

import bisect
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dawnpost.llm import sharding
from dawnpost.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    with_edge_case_rows,
)
from tests.llm.plain import reference_xxhash64


def reference_consistent_hashing(keys, capacities, virtual_nodes):
    ring = Ring.of(np.arange(len(capacities)), virtual_nodes)
    points = ring.points.tolist()
    owners = ring.shards.tolist()
    shards = [[] for _ in capacities]
    pending = sorted(keys, key=lambda key: reference_xxhash64(reference_xxhash64(key)))
    while pending:
        is_full = [
            len(members) == capacity for members, capacity in zip(shards, capacities)
        ]
        batch, pending = pending, []
        for key in batch:
            index = bisect.bisect_left(points, reference_xxhash64(key))
            shard = next(
                owner for owner in owners[index:] + owners[:index] if not is_full[owner]
            )
            (
                shards[shard] if len(shards[shard]) < capacities[shard] else pending
            ).append(key)
    return [
        (key, shard, slot)
        for shard, members in enumerate(shards)
        for slot, key in enumerate(members)
    ]


def get_shard_loads(sharded_df):
    """Return the row count per shard, asserting that its slots are contiguous from 0."""
    assignments = sorted(map(tuple, sharded_df.select("shard", "slot").collect()))
    loads = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    ]
    return loads


@pytest.mark.parametrize(
    "slack, capacities",
    [(0, [201, 201, 201, 200, 200]), (0.1, [221, 221, 221, 221, 220])],
)
def test_assigns_rows_to_next_ring_shard_with_capacity(
    spark, tiny_tasks, slack, capacities
):
    keys = [n * n - 5000 for n in range(1003)]
    docs = create_documents_df(
        spark, [(key, "text") for key in keys], "shard", "slot", "position"
    )
    result = assign_shards(docs, 5, slack=slack, virtual_nodes=3)
    assert_adds_columns(
        result, ["shard", "slot"], reference_consistent_hashing(keys, capacities, 3)
    )


def test_adding_shard_moves_few_rows_between_existing_shards(spark):
    docs = spark.range(18_000).toDF("doc_id")
    before, after = (
        assign_shards(docs, n).select("doc_id", "shard").collect() for n in (8, 9)
    )
    moved = Counter(row.shard for row in set(after) - set(before))
    assert moved[8] == 2000 and moved.total() < 2600


def test_preserves_edge_case_rows_and_distributes_skewed_key(
    spark, tiny_tasks, monkeypatch
):
    original_line_up = sharding._line_up
    queue_dfs = []

    def spy_line_up(*args):
        queue_dfs.append(original_line_up(*args))
        return queue_dfs[-1]

    monkeypatch.setattr(sharding, "_line_up", spy_line_up)
    rows = with_edge_case_rows(["text"] * 189) + [(7, "again")] * 600
    result = assign_shards(create_documents_df(spark, rows), 8)
    assert_adds_columns(result, ["text"], rows)
    assert get_shard_loads(result) == dict.fromkeys(range(8), 100)
    assert queue_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0] < 200


def test_shard_files_are_sorted_by_slot(spark, tiny_tasks, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(150))


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    result = assign_shards(
        create_documents_df(spark, [(n, None) for n in range(count)]), 8
    )
    assert list(get_shard_loads(result).values()) == [1] * count

import random

import numpy as np
from pyspark.sql.functions import lit

from dawnpost.llm.arrays import TextArray
from dawnpost.llm.minhash import ShingleSets, spanning_edges
from dawnpost.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    near_duplicates,
)
from dawnpost.llm.set_tiles import TilingConfig, find_verified_edges, tiles
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.llm.plain import reference_find_near_duplicates
from tests.llm.plans import parse_shuffles, staged_plans
from tests.support import get_query_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def check(spark, rows, size, **kwargs):
    result = near_duplicates(
        create_documents_df(spark, rows, "kept", "component"), size, **kwargs
    )
    assert_adds_columns(
        result,
        ["n_shingles", "component_id", "kept"],
        reference_find_near_duplicates(rows, size),
    )


def apply_random_edits(base_words, rng, num_edits):
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"new{rng.random()}"
    return " ".join(edited_words)


def test_exact_duplicates_transitive_matches_and_threshold_boundary(spark):
    chain = words(400, "chain")
    at_threshold = words(103, "at")
    below_threshold = words(103, "below")
    texts = [
        *(" ".join(chain[start : start + 100]) for start in range(300, 0, -9)),
        *(
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:83],
                below_threshold,
                below_threshold[:82],
            )
        ),
        "Two\tWORDS",
        " two words\n",
        "words two",
        "ÉTÉ",
        "été",
        "again " * 9,
        "again " * 90,
        generate_text(60, "without an id"),
        generate_text(59_000, "long"),
    ]
    check(spark, with_edge_case_rows(texts), size=4)


def test_deduplication_keeps_one_row_per_component_and_shuffles_rows_once(spark):
    texts = [
        generate_text(size, seed)
        for seed in range(3)
        for size in (99, 100, 100, 30, 30)
    ]
    rows = with_edge_case_rows(texts, long_words=5_000)
    docs_df = create_documents_df(spark, rows, "alone", "is_copy")
    with settings(spark, NO_BROADCAST_CONF), staged_plans() as plans:
        deduplicated_df = drop_near_duplicates(docs_df)
    expected = reference_find_near_duplicates(rows, 5)
    assert_adds_columns(
        deduplicated_df,
        ["text"],
        {row for row, (*_, is_kept) in zip(rows, expected) if is_kept},
    )
    shuffled_columns = [
        columns
        for _, columns in parse_shuffles(*plans, get_query_plan(deduplicated_df))
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert (
        sum("first" in columns or "row" in columns for columns in shuffled_columns) == 1
    )


def test_dense_cluster_near_threshold_preserves_connectivity(spark):
    rng = random.Random(3)
    base_words = words(120, "base")
    texts = [
        apply_random_edits(base_words, rng, rng.choice([1, 2, 2, 3, 3, 4, 6]))
        for _ in range(250)
    ]
    texts += [
        f"{generate_text(30, 'boilerplate')} {generate_text(12, n)}" for n in range(100)
    ]
    small_config = {
        "forest": LSHForestConfig(leaf_size=2),
        "tiling": TilingConfig(block_nodes=20, screen_blocks=2),
    }
    check(spark, list(enumerate(texts)), size=5, **small_config)


def test_templated_documents_are_compared_only_with_likely_candidates(spark):
    template = generate_text(84, "template")
    # The template itself matches every document that adds 20 words, but none that adds more.
    texts = [
        template,
        *(f"{template} {generate_text(20 + n % 2, n)}" for n in range(1, 2001)),
    ]
    shingle_sets = ShingleSets.of(TextArray.of(texts), 5)
    shingles_df = spark.createDataFrame(
        enumerate(shingle_sets.pack()), "node long, shingles binary"
    )
    members_df = spark.createDataFrame(
        [
            (0, node, node, size)
            for node, size in enumerate(shingle_sets.sizes.tolist())
        ],
        "cell long, node long, component long, n_shingles long",
    )
    args = members_df, shingles_df, 80, TilingConfig(block_nodes=20)
    assert tiles(*args).count() < len(texts)
    connected_nodes = {
        node for edge in find_verified_edges(*args).collect() for node in edge
    }
    assert connected_nodes == set(range(0, 2001, 2))


def test_skewed_cell_is_salted_across_tasks(spark):
    rows = [(0, node, node, 1) for node in range(3000)]
    members_df = spark.createDataFrame(
        rows, "cell long, node long, component long, n_shingles long"
    )
    shingles_df = members_df.select("node", lit(b"").alias("shingles"))
    with settings(spark, NO_BROADCAST_CONF), staged_plans() as plans:
        tiles_df = tiles(members_df, shingles_df, 80, TilingConfig())
        plans.append(get_query_plan(tiles_df))
    shuffle_keys = [key for key, columns in parse_shuffles(*plans) if "node" in columns]
    assert ["cell", "salt"] in shuffle_keys and ["cell"] not in shuffle_keys
    assert tiles_df.select("component").distinct().count() == 3000


def test_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    tokens = words(400, "text")
    shingle_sets = ShingleSets.of(
        TextArray.of([" ".join(tokens[:302]), " ".join(tokens[100:])]), 3
    )
    first, second = shingle_sets.signatures(4000)
    assert abs((first == second).mean() - 0.5) < 0.03


def test_lsh_forest_splits_only_oversized_buckets():
    paths = np.array([[1, 0], [2, 0], [2, 5], [3, 0], [3, 1], [3, 2], [3, 2], [4, 0]])
    starts, hubs, is_split = LSHForestConfig(
        root_depth=1, max_depth=2, leaf_size=2
    ).leaves(paths)
    assert starts.tolist() == [0, 1, 3, 5, 7]
    assert hubs.tolist() == [0, 1, 5, 5, 7]
    # The first and last buckets may continue in another batch.
    assert is_split.tolist() == [True, False, True, True, True]


def test_spanning_edges_point_to_minimum_node():
    nodes, roots = spanning_edges(
        np.array([9, 7, 5, 20, 8]), np.array([7, 5, 3, 21, 8])
    )
    assert dict(zip(nodes.tolist(), roots.tolist())) == {5: 3, 7: 3, 9: 3, 21: 20}

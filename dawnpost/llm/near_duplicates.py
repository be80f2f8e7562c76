"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets form one node. Each tree reads a node's MinHash signature from
a different offset, and sorting those paths makes nodes with long common prefixes adjacent. Nodes
whose paths match up to the root depth form a region. A sparse region is a single leaf; a dense one
is split on longer prefixes until its leaves are small. Each leaf also includes the region's hub,
the node on its most populated path. Leaf members are compared on their full shingle sets.

Splitting can separate similar nodes, so a second pass over each split region compares the pairs
that are not yet connected, exactly and in tiles. By then a cluster of near-duplicates is already a
single component, so it adds little cost regardless of its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.llm.arrays import TextArray, changes
from dawnpost.llm.frames import (
    attach,
    attach_by_key,
    row_key,
    stage,
    make_text_udf,
    sanitized_text,
)
from dawnpost.llm.minhash import ShingleSets
from dawnpost.llm.set_tiles import TilingConfig, find_verified_edges
from dawnpost.operators.components import connected_components
from dawnpost.skew import first_per_key, join_aggregated, nulls_last


@dataclass(frozen=True)
class LSHForestConfig:
    """Parameters of the LSH forest index.

    Two sets with similarity s share no region with probability (1 - s ** root_depth) ** trees: three
    in a million at 0.8, and lower above that. A lower threshold needs a lower `root_depth`. The
    other fields only affect performance.
    """

    trees: int = 32
    root_depth: int = 5
    max_depth: int = 12
    leaf_size: int = 32

    def leaves(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition sorted paths into leaves.

        Return each leaf's first row, its hub, and whether its region may have been split.
        """
        row_idx = np.arange(len(paths))
        prefix_matches = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1)
        prefix_lengths = np.append(0, prefix_matches.sum(axis=1))
        is_new_region = prefix_lengths < self.root_depth

        def get_run_lengths(boundaries: np.ndarray) -> np.ndarray:
            run_ids = np.cumsum(boundaries)
            return np.bincount(run_ids)[run_ids]

        boundaries, density = is_new_region, 0
        for depth in range(self.root_depth + 1, self.max_depth + 2):
            sizes = get_run_lengths(boundaries)
            boundaries, density = (
                boundaries | (sizes > self.leaf_size) & (prefix_lengths < depth),
                density + sizes,
            )
        # Keep at most one boundary per `leaf_size` rows, merging singletons with their neighbours.
        starts = np.flatnonzero(boundaries)
        region_pos = row_idx - np.maximum.accumulate(row_idx * is_new_region)
        starts = starts[
            is_new_region[starts] | changes(region_pos[starts] // self.leaf_size)
        ]

        region_ids = np.cumsum(is_new_region) - 1
        hubs = np.lexsort((-density, region_ids))[is_new_region]
        maybe_split = (
            (get_run_lengths(is_new_region) > self.leaf_size)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        )
        return starts, hubs[region_ids[starts]], maybe_split[starts]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. Two documents are linked if their
    shingle sets have a Jaccard similarity of at least `min_percent`. `component_id` is the smallest
    `doc_id` in the connected component, and `kept` flags that document.

    A text with fewer than `shingle_words` words forms one shingle; null and blank texts never match.
    Texts are not truncated. A null `doc_id` sorts last, and ties between texts with the same ID are
    broken deterministically. Duplicate rows are preserved and get the same values. Empty input gives
    empty output. Existing output columns are overwritten; all others pass through.
    """
    signatures, nodes, leaves = _build_lsh_forest(docs, shingle_words, forest)
    candidate_keys = nodes.join(_get_candidate_nodes(leaves), "node").select(
        "key", "node"
    )
    candidates = join_aggregated(
        docs.select(row_key().alias("key"), "text"), candidate_keys, ["key"]
    )
    shingle_sets = _compute_shingle_sets(
        candidates.select("node", "text").distinct(), shingle_words
    )
    clustered = _with_representatives(nodes, leaves, shingle_sets, min_percent, tiling)

    doc_digests = signatures.select("key", "digest", "n_shingles").distinct()
    assignments = join_aggregated(
        doc_digests, clustered.select("digest", "leader"), ["digest"], "left"
    )
    return attach_by_key(
        docs,
        assignments.withColumn("leader", coalesce("leader", "key")),
        lambda row: struct(
            row["n_shingles"].alias("n_shingles"),
            row["leader"]["id"].alias("component_id"),
            (row["leader"] == row["key"]).alias("kept"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, deduplicated and with all columns unchanged.

    The corpus is shuffled once. That pass drops duplicate rows and exact copies, and partitions out
    the candidates: documents with a neighbour in the forest. Only candidates are read again and
    joined to the component representatives.
    """
    signatures, nodes, leaves = _build_lsh_forest(docs, shingle_words, forest)
    duplicate_keys = (
        signatures.where(col("n_shingles") > 0)
        .select("key")
        .subtract(nodes.select("key"))
    )
    candidate_keys = nodes.join(_get_candidate_nodes(leaves), "node").select(
        "key", "node"
    )
    key_status = stage(
        union_by_name(candidate_keys, duplicate_keys.withColumn("is_copy", lit(True)))
    )
    # Match the staged key type exactly, so the join needs no cast and therefore no extra shuffle.
    join_key = row_key().cast(key_status.schema["key"].dataType).alias("key")
    unique_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    remaining = unique_docs.join(key_status, "key", "left").where(isnull("is_copy"))
    remaining = stage(
        remaining.select("row", "node", isnull("node").alias("alone")), ["alone"]
    )

    candidates = remaining.where(~col("alone"))
    shingle_sets = _compute_shingle_sets(
        candidates.select("node", "row.text"), shingle_words
    )
    clustered = _with_representatives(nodes, leaves, shingle_sets, min_percent, tiling)
    representatives = stage(clustered.where(col("leader") == col("key")).select("node"))
    for staged_df in (signatures, nodes, leaves, shingle_sets):
        scratch.release(staged_df)
    return (
        remaining.where("alone")
        .unionByName(candidates.join(representatives, "node"))
        .select("row.*")
    )


def _canonical_sort_order() -> list[Column]:
    return [*nulls_last("key.id"), col("key.hash")]


def _build_lsh_forest(
    docs: DataFrame, shingle_words: int, forest: LSHForestConfig
) -> tuple[DataFrame, ...]:
    """Return per-row signatures, one `node` per distinct shingle set, and the forest's leaves."""
    signatures = stage(
        _compute_signatures(docs, shingle_words, forest.trees * forest.root_depth)
    )
    nodes = first_per_key(
        signatures.where(col("n_shingles") > 0), ["digest"], _canonical_sort_order()
    )
    nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))
    return signatures, nodes, stage(_build_leaves(nodes, forest))


def _with_representatives(
    nodes: DataFrame,
    leaves: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Cluster the nodes and add `leader`, the key of each component's representative."""
    components = nodes.select(
        "node", "digest", "key", "n_shingles", col("node").alias("component")
    )
    for cells in (_leaf_cells(leaves), _region_cells(leaves)):
        members = stage(cells.join(components.drop("digest", "key"), "node"))
        components = stage(
            _merge_components(
                components,
                find_verified_edges(members, shingle_sets, min_percent, tiling),
            )
        )
    representative = min_by("key", struct(*_canonical_sort_order())).alias("leader")
    return join_aggregated(
        components, components.groupBy("component").agg(representative), ["component"]
    )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, n_permutations: int
) -> DataFrame:
    def compute_minhash(texts: TextArray) -> tuple:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        signatures = [row.tobytes() for row in shingle_sets.signatures(n_permutations)]
        return (
            shingle_sets.sizes,
            list(map(xxhash.xxh3_128_digest, shingle_sets.pack())),
            signatures,
        )

    schema = "n_shingles long, digest binary, signature binary"
    signature = make_text_udf(docs.sparkSession, schema, compute_minhash)(
        sanitized_text()
    )
    return attach(docs.select(row_key().alias("key"), "text"), signature).drop("text")


def _build_leaves(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each leaf's `members` and `hub`, plus its `region` if that may have been split."""

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (
                TextArray.of(batch["path"]).data.view(np.uint16).reshape(len(batch), -1)
            )
            starts, hubs, maybe_split = forest.leaves(paths)
            offsets = np.append(starts, len(batch))
            has_candidates = maybe_split | (np.diff(offsets) > 1)
            regions = [
                paths[start, : forest.root_depth].tobytes() if is_split else None
                for start, is_split in zip(
                    starts[has_candidates], maybe_split[has_candidates]
                )
            ]
            members = pa.ListArray.from_arrays(offsets, batch["node"]).filter(
                has_candidates
            )
            columns = [
                pa.array(regions, pa.binary()),
                members,
                batch["node"].take(hubs[has_candidates]),
            ]
            yield pa.record_batch(columns, ["region", "members", "hub"])

    tree_offsets = [2 * forest.root_depth * tree + 1 for tree in range(forest.trees)]
    path = substring(concat("signature", "signature"), "start", 2 * forest.max_depth)
    return (
        nodes.withColumn("start", explode(lit(tree_offsets)))
        .select(path.alias("path"), "node")
        .repartitionByRange("path", "node")
        .sortWithinPartitions("path", xxhash64("path", "node"))
        .mapInArrow(extract_leaves, "region binary, members array<bigint>, hub long")
    )


def _get_candidate_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.select(explode("members").alias("node")).distinct()


def _compute_shingle_sets(node_texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `text` column with the packed `shingles` of each `node`."""

    def compute_shingles(texts: TextArray) -> list[pa.Array]:
        return [ShingleSets.of(texts, shingle_words).pack().to_arrow()]

    shingles = make_text_udf(
        node_texts.sparkSession, "shingles binary", compute_shingles
    )(sanitized_text())
    return stage(attach(node_texts, shingles).drop("text"))


# A cell is a group of nodes to compare pairwise. The trees find mostly the same neighbours, so leaves
# or regions with the same minimum node share a cell, and each set is shuffled once for all of them.


def _leaf_cells(leaves: DataFrame) -> DataFrame:
    nodes = explode(array_append("members", col("hub")))
    return leaves.select(
        array_min("members").alias("cell"), nodes.alias("node")
    ).distinct()


def _region_cells(leaves: DataFrame) -> DataFrame:
    members = leaves.dropna().select("region", explode("members").alias("node"))
    cells = members.groupBy("region").agg(F.min("node").alias("cell"))
    return join_aggregated(members, cells, ["region"]).select("cell", "node").distinct()


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    component_mapping = connected_components(edges).select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined = join_aggregated(components, component_mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )

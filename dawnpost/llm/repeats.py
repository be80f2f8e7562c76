"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array only finds repeats within its shard, so the data is partitioned by content. The
anchor (minimizer) of a text window is the minimum hash of its shorter substrings, and a passage is
a run of windows with the same anchor. Identical windows have the same anchor, so they land in the
same shard. Passages whose anchor occurs only once cannot contain a repeat and are never shuffled.

Identical passages are deduplicated and counted before sharding. If an anchor's distinct passages
would still overflow a shard, they are repartitioned by longer anchors, up to the full window.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dawnpost.llm.arrays import (
    TextArray,
    chain,
    changes,
    sizes_to_offsets,
    sliding_reduce,
    expand_ranges,
    segment_sum,
)
from dawnpost.llm.frames import attach_by_key, row_key, stage, make_text_udf
from dawnpost.llm.suffix_array import permuted_common_prefixes, suffix_array
from dawnpost.skew import join_aggregated, split_large_groups

# Anchor length at each level of splitting, as a fraction of the window size.
_ANCHOR_SHARES = (0.25, 0.625, 0.875, 1.0)
_BLOCK_WINDOWS = 1 << 15
_PASSAGE_WINDOWS = 512
_BATCH_PASSAGES = 4096
_SEPARATOR = 1
_SCHEMA = (
    "n_bytes long, n_removed long, removed array<struct<start: bigint, end: bigint>>, "
    "remainder binary"
)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, shard_bytes: int = 480_000
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once.

    Adds `n_bytes`, `n_removed`, the maximal `removed` spans as offsets into the UTF-8 text, and
    `remainder`, which is binary because a span may split a character. All occurrences are removed,
    even if they overlap or are in the same document. Matches never cross document boundaries.

    Null text is treated as empty, and a text shorter than `window` is unchanged. Duplicate rows are
    preserved and count as repeats of each other; `doc_id` may be null or non-unique. Very long
    texts are spread over many shards. Empty input gives empty output. Existing columns with the
    output names are overwritten; all others pass through. `shard_bytes` controls memory per task
    and does not affect the result.
    """
    remove_udf = make_text_udf(docs.sparkSession, _SCHEMA, _remove_spans)
    content = F.col("text").cast("string").cast("binary")
    texts = docs.select(row_key().alias("key"), content.alias("bytes"))
    anchor_sizes = sorted({math.ceil(fraction * window) for fraction in _ANCHOR_SHARES})
    spans = _repeated_spans(texts, window, anchor_sizes, shard_bytes)
    doc_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return attach_by_key(
        docs, stage(doc_spans), lambda match: remove_udf(content, match["spans"])
    )


def _repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) that cover all repeated windows in `bytes`."""
    passages = stage(_shared_passages(texts, window, anchor_sizes[0]))
    distinct = stage(passages.groupBy("digest", "anchor", "times", "bytes").count())
    size = F.length("bytes")
    duplicates = distinct.where(F.col("count") > 1)
    spans = duplicates.select("digest", lit(0).alias("start"), size.alias("end"))

    if next_anchor_sizes := anchor_sizes[1:]:
        distinct, skewed = split_large_groups(distinct, ["anchor"], shard_bytes, size)
        if skewed is not None:
            subtexts = skewed.select(F.col("digest").alias("key"), "bytes")
            spans = spans.union(
                _repeated_spans(subtexts, window, next_anchor_sizes, shard_bytes)
            )

    n_shards = math.ceil((distinct.agg(F.sum(size)).first()[0] or 1) / shard_bytes)
    sharded = distinct.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    shard_spans = sharded.groupBy("shard").applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, window),
        "digest binary, start long, end long",
    )
    return join_aggregated(
        passages, stage(_merge_passage_spans(spans.union(shard_spans))), ["digest"]
    ).select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _merge_passage_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per passage to limit fan-out when joining back to its duplicates."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("digest", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _shared_passages(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Return the location, bytes and digest of each passage whose anchor occurs more than once."""
    key_type = texts.schema["key"].dataType.simpleString()
    base_schema = f"key {key_type}, offset long, anchor long, times long"
    locate = partial(_locate_passages, window=window, anchor_size=anchor_size)
    locations = stage(texts.mapInArrow(locate, f"{base_schema}, length long"))
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") > 1)
    )
    candidate_locations = (
        join_aggregated(locations, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("offset", "anchor", "times", "length")).alias("places"))
        .withColumn("places", sort_array("places"))
    )
    candidate_texts = join_aggregated(texts, stage(candidate_locations), ["key"])
    return candidate_texts.mapInArrow(
        _extract_passages, f"{base_schema}, bytes binary, digest binary"
    )


def _locate_passages(batches: Batches, window: int, anchor_size: int) -> Batches:
    for batch in batches:
        texts = TextArray.of(batch["bytes"])
        block_starts = range(0, len(texts.data) - window + 1, _BLOCK_WINDOWS)
        if blocks := [
            _locate_passages_in_block(texts, start, window, anchor_size)
            for start in block_starts
        ]:
            text_idx, *columns = map(np.concatenate, zip(*blocks))
            names = ["key", "offset", "anchor", "times", "length"]
            yield pa.record_batch([batch["key"].take(text_idx), *columns], names)


def _locate_passages_in_block(
    texts: TextArray, low: int, window: int, anchor_size: int
) -> list[np.ndarray]:
    """Return each passage's text index, offset, anchor, anchor count (capped at 2) and length."""
    data = texts.data[low : low + _BLOCK_WINDOWS + window - 1]
    hashes = sliding_reduce(data.astype(np.uint64), anchor_size, chain)
    anchors = sliding_reduce(hashes, window - anchor_size + 1, np.minimum)

    is_start = changes(anchors)
    boundaries = np.append(texts.offsets, texts.offsets - window + 1) - low
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(anchors))
    for run in np.flatnonzero(sizes > _PASSAGE_WINDOWS):
        is_start[starts[run] : starts[run] + sizes[run] : _PASSAGE_WINDOWS] = True

    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(anchors)) + window - 1
    anchor_recurs = (hashes[window - anchor_size :] == anchors) & ~is_start
    anchor_counts = 1 + np.logical_or.reduceat(anchor_recurs, starts)
    text_idx = np.searchsorted(texts.offsets, low + starts, "right") - 1
    offsets = low + starts - texts.offsets[text_idx]
    in_bounds = low + starts + window <= texts.offsets[text_idx + 1]
    columns = text_idx, offsets, anchors[starts].view(np.int64), anchor_counts, lengths
    return [column[in_bounds] for column in columns]


def _extract_passages(batches: Batches) -> Batches:
    for batch in batches:
        texts, locations = TextArray.of(batch["bytes"]), batch["places"].flatten()
        text_idx = pc.list_parent_indices(batch["places"]).to_numpy()
        for start in range(0, len(locations), _BATCH_PASSAGES):
            chunk = slice(start, start + _BATCH_PASSAGES)
            offset, anchor, count, length = (
                col.to_numpy() for col in locations[chunk].flatten()
            )
            content = texts.data.take(
                expand_ranges(texts.offsets[text_idx[chunk]] + offset, length)
            )
            passages = TextArray(content, sizes_to_offsets(length))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx[chunk]),
                    "offset": offset,
                    "anchor": anchor,
                    "times": count,
                    "bytes": passages.to_arrow().cast(pa.binary()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, passages), pa.binary()
                    ),
                }
            )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find runs of windows that share a `window`-byte prefix with a suffix array neighbour."""
    # After deduplication an anchor may occur only once, in which case its passage cannot match.
    _, anchor_idx = np.unique(shard["anchor"].to_numpy(), return_inverse=True)
    shard = shard.filter(
        np.bincount(anchor_idx, shard["times"].to_numpy())[anchor_idx] > 1
    )
    passages = TextArray.of(shard["bytes"])
    symbols = np.insert(
        passages.data.astype(np.uint16) + 2, passages.offsets[1:], _SEPARATOR
    )
    symbols = np.append(symbols, np.uint16(0))
    prev_suffix, lcp = permuted_common_prefixes(symbols, suffix_array(symbols))

    passage_starts = passages.offsets + np.arange(len(passages) + 1)
    is_repeated = lcp >= window
    is_repeated[
        expand_ranges(passage_starts[1:] - window, np.full(len(passages), window))
    ] = False
    is_repeated[prev_suffix[is_repeated]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    passage_idx = np.searchsorted(passage_starts, run_starts, "right") - 1
    return pa.table(
        {
            "digest": shard["digest"].take(passage_idx),
            "start": run_starts - passage_starts[passage_idx],
            "end": run_ends + window - 1 - passage_starts[passage_idx],
        }
    )


def _remove_spans(texts: TextArray, spans: pa.ListArray) -> tuple:
    text_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    base = texts.offsets[text_idx]
    # Sorting starts and ends independently does not change the union of the spans.
    starts, ends = (
        np.sort(base + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    is_run_start = changes(text_idx)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    starts, ends, base = (
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
        base[is_run_start],
    )

    run_offsets = np.searchsorted(text_idx[is_run_start], np.arange(len(texts) + 1))
    removed = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    n_bytes = np.diff(texts.offsets)
    n_removed = segment_sum(ends - starts, run_offsets)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    remainder = TextArray(texts.data[keep_mask], sizes_to_offsets(n_bytes - n_removed))
    return (
        n_bytes,
        n_removed,
        pa.ListArray.from_arrays(run_offsets, removed),
        remainder.to_arrow(),
    )

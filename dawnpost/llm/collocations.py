"""Collocation extraction by level-wise frequent n-gram mining (SETM; Houtsma and Swami, 1995).

The occurrence relation for length n records the positions of every n-gram. It is staged to shared
storage in position order, aggregated into counts, and semi-joined with the frequent n-grams. The
result is self-joined with a merge join on segment and adjacent position. This yields the relation
for length n + 1, where an n-gram is keyed by its `head` (all but the last word) and its `tail` (all
but the first word).

Texts are processed in blocks of a few megabytes. Word positions are numbered within a block, with a
gap between segments, so positions that differ by one are always adjacent in the same segment.

Each block of a relation is dictionary-encoded. Every distinct n-gram is one narrow row holding its
dictionary index, `entry`, and its `count`. The first row also stores `occurrences`, which maps each
position to an entry. Aggregations and semi-joins read only the narrow rows, so even the most
frequent word sends a task just a few bytes per block, and occurrences are shuffled once, by block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from dawnpost import scratch
from dawnpost.llm.arrays import TextArray
from dawnpost.llm.frames import SLICE_BYTES, configure_executors, stage, sanitized_text
from dawnpost.skew import join_aggregated, top_per_key

_UNDETERMINED = "und"
_BLANK, _STOP = b" ."
# Lowercases A-Z, and maps word delimiters to a space and segment delimiters to a period.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t,;:!?\n\v\f\r", b" .........").lower()
_ENTRY_SCHEMA = "block long, entry int, count int, occurrences binary"
# Sentinel for a position where no n-gram starts, and for the id of an infrequent entry.
_NONE = -1
_SCALE = 1_000_000
# Number of salt buckets in each partial top-k round before the final per-language ranking.
_SHARES = (4096, 64)

Batches = Iterator[pa.RecordBatch]


def find_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, nested_percent: int = 50
) -> DataFrame:
    """Find each `phrase` of 2 to `max_words` words with at least `min_count` occurrences per `lang`.

    A-Z are lowercased. Texts are split into segments on line breaks and `.,;:!?`, and segments into
    words on spaces and tabs. Phrases never span segments, and overlapping occurrences all count.

    `a` is the phrase count and `n` is the total word count of its language. Splitting the phrase in
    two gives parts with counts `l` and `r`, and the exact `score` floor(1000000 * a * a / (l * r)).
    The lowest-scoring split is used, with ties going to the first. A phrase is dropped if it is
    nested in a longer frequent phrase that has at least `nested_percent` of its occurrences.

    Null texts have no words, and a null `lang` becomes `und`. Long texts and words are not
    truncated, and duplicate rows are each counted. Empty input returns no rows. Other columns are
    not read.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    totals, levels = _mine_frequent_ngrams(docs, max_words, min_count)
    phrases = _build_unigram_phrases(levels[0])
    results = []
    for ngrams, longer in zip(levels[1:], [*levels[2:], None]):
        phrases = stage(_build_ngram_phrases(ngrams, phrases))
        results.append(
            phrases
            if longer is None
            else _drop_nested_phrases(phrases, longer, nested_percent)
        )
    split = min_score_split(col("a"), col("lefts"), col("rights"))
    scored = reduce(DataFrame.union, results).select(
        "lang", array_join("words", " ").alias("phrase"), "a", split.alias("cut")
    )
    return join_aggregated(scored, totals, ["lang"]).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top `count` rows per language, with `rank` by `score` desc, `a` desc, `phrase`."""
    order = [desc("score"), desc("a"), col("phrase")]
    candidates = collocations
    for num_buckets in _SHARES:
        candidates = candidates.withColumn(
            "share", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        candidates = top_per_key(candidates, ["lang", "share"], order, count)
    ranked = top_per_key(candidates, ["lang"], order, count)
    return ranked.select(
        "lang", col("pos").alias("rank"), *collocations.drop("lang").columns
    )


def min_score_split(count: Column, left_counts: Column, right_counts: Column) -> Column:
    """Return `score`, `l` and `r` for the first lowest-scoring split, using exact arithmetic."""

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    def score_split(left: Column, index: Column) -> Column:
        right = right_counts[index]
        score = call_function(
            "div", to_decimal(count) * count * _SCALE, to_decimal(left) * right
        )
        return struct(
            score.alias("score"), index.alias("k"), left.alias("l"), right.alias("r")
        )

    return array_min(transform(left_counts, score_split))


def _mine_frequent_ngrams(
    docs: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return word totals `n` per language, and frequent n-grams per length with `id` and `a`."""
    configure_executors(docs.sparkSession)
    texts = docs.select(
        monotonically_increasing_id().alias("row"),
        coalesce(col("lang").cast("string"), lit(_UNDETERMINED)).alias("lang"),
        sanitized_text().alias("text"),
    )
    relation = stage(
        texts.mapInArrow(
            _build_word_relation, f"lang string, word string, {_ENTRY_SCHEMA}"
        )
    )
    totals = stage(relation.groupBy("lang").agg(F.sum("count").alias("n")))

    key, levels = ["lang", "word"], []
    for length in range(1, max_words + 1):
        counts = relation.groupBy(*key).agg(F.sum("count").alias("a"))
        frequent = counts.where(col("a") >= min_count)
        levels.append(stage(frequent.withColumn("id", monotonically_increasing_id())))
        if length < max_words:
            relation = _extend_relation(
                relation, levels[-1], key, is_last=length + 1 == max_words
            )
            key = ["head", "tail"]
    scratch.release(relation)
    return totals, levels


def _extend_relation(
    relation: DataFrame, frequent: DataFrame, key: list[str], is_last: bool
) -> DataFrame:
    """Build and stage the relation for the next n-gram length, then release the current one."""
    # `frequent` is unique on the join key, so this acts as a semi-join that also adds the id.
    kept = stage(
        relation.join(frequent.hint("merge"), key).select("block", "entry", "id")
    )
    occurrences = relation.where(col("entry") == 0).select("block", "occurrences")
    blocks = occurrences.groupBy("block").cogroup(kept.groupBy("block"))
    extended = blocks.applyInArrow(
        _merge_adjacent, f"head long, tail long, {_ENTRY_SCHEMA}"
    )
    extended = stage(extended.select("head", "tail", "count") if is_last else extended)
    for intermediate in (relation, kept):
        scratch.release(intermediate)
    return extended


def _build_word_relation(batches: Batches) -> Batches:
    """Encode each batch as one block of the unigram relation, identified by its first row id."""
    for batch in filter(len, batches):
        tokenized = map(
            _tokenize_with_position_deltas,
            TextArray.of(batch["text"]).slices(SLICE_BYTES),
        )
        words, word_counts, deltas = (
            pa.concat_arrays(map(pa.array, chunks)) for chunks in zip(*tokenized)
        )
        words = words.dictionary_encode()
        languages = batch["lang"].dictionary_encode()
        lang_indices = np.repeat(languages.indices.to_numpy(), word_counts)
        positions = np.cumsum(deltas, dtype=np.int32)

        lang, word, entries = _encode_occurrences(
            batch["row"][0], lang_indices, words.indices.to_numpy(), positions
        )
        lang = languages.dictionary.take(lang)
        word = words.dictionary.take(word).cast(pa.string())
        yield pa.record_batch({"lang": lang, "word": word, **entries})


def _tokenize_with_position_deltas(
    texts: TextArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, the word count of each text, and the delta-encoded word positions."""
    texts = texts.translated(_NORMALIZATION_TABLE)
    is_boundary = texts.data == _STOP
    words, starts = texts.runs(~is_boundary & (texts.data != _BLANK))
    offsets = np.searchsorted(starts, texts.offsets)
    deltas = np.ones(len(words) + 1, np.int8)
    deltas[offsets] = deltas[np.searchsorted(starts, np.flatnonzero(is_boundary))] = 2
    return words.to_arrow(), np.diff(offsets), deltas[:-1]


def _merge_adjacent(block: pa.Table, kept: pa.Table) -> pa.Table:
    """Self-join the occurrences of a block's frequent entries (`kept`) on adjacent positions."""
    occurrences = np.frombuffer(block["occurrences"][0].as_buffer(), np.int32)
    # Positions without an entry hold -1, which indexes the extra sentinel at the end.
    ids = np.full(occurrences.max() + 2, _NONE, np.int64)
    ids[kept["entry"].to_numpy()] = kept["id"].to_numpy()
    positions = np.flatnonzero((ids != _NONE)[occurrences])
    pair_starts = positions[:-1][np.diff(positions) == 1]

    pair_entries = occurrences[pair_starts], occurrences[pair_starts + 1]
    head, tail, entries = _encode_occurrences(
        block["block"][0], *pair_entries, pair_starts
    )
    return pa.table({"head": ids[head], "tail": ids[tail], **entries})


def _encode_occurrences(
    block: pa.Scalar,
    major_key: np.ndarray,
    minor_key: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """Dictionary-encode a block by a two-part key; return both key arrays and the entry columns."""
    packed_keys = major_key.astype(np.int64) << 32 | minor_key
    unique_keys, entries, counts = np.unique(
        packed_keys, return_inverse=True, return_counts=True
    )
    occurrences = np.full(positions.max(initial=0) + 1, _NONE, np.int32)
    occurrences[positions] = entries
    occurrence_chunks = [
        pa.array([occurrences.tobytes()]),
        pa.nulls(len(unique_keys), pa.binary()),
    ]
    columns = {
        "block": pa.repeat(block, len(unique_keys)),
        "entry": pa.array(np.arange(len(unique_keys), dtype=np.int32)),
        "count": pa.array(counts, pa.int32()),
        "occurrences": pa.concat_arrays(occurrence_chunks)[: len(unique_keys)],
    }
    return *np.divmod(unique_keys, 1 << 32), columns


# `lefts` and `rights` hold the counts of the left and right parts at each split point of a phrase.


def _build_unigram_phrases(unigrams: DataFrame) -> DataFrame:
    empty_counts = array().cast("array<bigint>")
    return unigrams.withColumns(
        {"words": array("word"), "lefts": empty_counts, "rights": empty_counts}
    )


def _build_ngram_phrases(ngrams: DataFrame, subphrases: DataFrame) -> DataFrame:
    for join_key in ("head", "tail"):
        lookup = subphrases.select(
            col("id").alias(join_key), struct("*").alias(f"of_{join_key}")
        )
        ngrams = ngrams.join(lookup.hint("merge"), join_key)
    return ngrams.select(
        "id",
        "a",
        "of_head.lang",
        array_append("of_head.words", element_at("of_tail.words", -1)).alias("words"),
        array_append("of_head.lefts", col("of_head.a")).alias("lefts"),
        array_prepend("of_tail.rights", col("of_tail.a")).alias("rights"),
    )


def _drop_nested_phrases(
    phrases: DataFrame, longer: DataFrame, percent: int
) -> DataFrame:
    """One more word is enough to look at: a still longer phrase is no more frequent than that."""
    subphrases = longer.select(explode(array("head", "tail")).alias("id"), "a")
    extension_counts = subphrases.groupBy("id").agg(F.max("a").alias("around"))
    is_nested = 100 * col("around") >= percent * col("a")
    return (
        phrases.join(extension_counts, "id", "left")
        .where(~is_nested.eqNullSafe(True))
        .drop("around")
    )

"""Group spelling variants using a permuterm index.

Each word is suffixed with a terminator and rotated: `cat` gives `cat$`, `at$c`, `t$ca` and `$cat`.
Dropping a rotation's last character gives a prefix with one wildcard: `t$c` matches `c?t`. Words
that differ by a substitution at that position share the prefix, as does the word with that
character deleted, whose full rotation equals the prefix.

A single scan of each prefix group gives every word's neighbour count and the most frequent word,
without generating pairs. Group size is bounded by the alphabet size plus one.
"""

import string
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from dawnpost.llm.frames import configure_executors, stage, sanitized_text
from dawnpost.skew import join_aggregated

_LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"
# A lone surrogate never occurs in valid text.
_TERMINATOR = "\ud800"
# Longer rotations are hashed to keep the cost per word linear in its length.
_MAX_ROTATION_LENGTH = 64
_BATCH_ROTATIONS = 50_000
_TASK_LETTERS = 250_000

# Index entry roles: a full rotation, or one that skips a character. If the skipped character
# repeats the previous one, its deletion neighbour was already counted at that position.
_WHOLE, _SKIPS, _SKIPS_REPEAT = range(3)

Batches = Iterator[pa.RecordBatch]


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 letters.

    Only A-Z are lowercased. Null or empty texts yield no rows, long texts are not truncated, and
    input rows are not deduplicated. `doc_id` may be null; other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitized_text(), lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per `word` with at least `min_length` code points and `min_count` occurrences.
    `n` is its frequency and `n_near` the number of words at Levenshtein distance 1, in code points.
    `form` is the most frequent of those neighbours (ties broken by code point order) and `form_n`
    its frequency; both are null unless `form_n` is at least `dominance` times `n`. `root` is the
    end of the chain of forms, or the word itself if it has no form.

    Duplicate rows in `occurrences` are counted and null words are excluded. Word length is
    unbounded. Empty input gives empty output. Other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could circle"
        )
    configure_executors(occurrences.sparkSession)
    words = occurrences.where(length("word") >= min_length)
    word_counts = (
        words.groupBy("word").agg(count("*").alias("n")).where(col("n") >= min_count)
    )
    ranked = word_counts.orderBy(desc("n"), "word")
    vocabulary = stage(ranked.withColumn("rank", monotonically_increasing_id()))

    # The index is much larger than the vocabulary, whose file splits would give too few partitions.
    total_chars = vocabulary.agg(F.sum(length("word"))).first()[0] or 0
    repartitioned = vocabulary.repartition(total_chars // _TASK_LETTERS + 1, "rank")
    neighbours = stage(
        _aggregate_neighbours(
            repartitioned.mapInArrow(
                _build_index_batches, "prefix binary, role byte, rank long"
            )
        )
    )
    forms = vocabulary.toDF("form", "form_n", "best")
    is_dominant = col("form_n") >= dominance * col("n")
    with_forms = stage(
        vocabulary.join(
            neighbours.join(forms.hint("merge"), "best").hint("merge"), "rank", "left"
        )
        .withColumns(
            {name: when(is_dominant, col(name)) for name in ("form", "form_n")}
        )
        .withColumn("n_near", zeroifnull("n_near"))
    )
    roots = _resolve_roots(
        with_forms.where(isnotnull("form")).select("word", col("form").alias("root"))
    )
    return with_forms.join(roots, "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_index_batches(batches: Batches) -> Batches:
    entries = (
        (prefix, role, rank)
        for batch in batches
        for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
        for prefix, role in _index_entries(word)
    )
    schema = pa.schema({"prefix": pa.binary(), "role": pa.int8(), "rank": pa.int64()})
    for chunk in batched(entries, _BATCH_ROTATIONS):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _index_entries(word: str) -> Iterator[tuple[bytes, int]]:
    for rotation in _rotations(word, skip=0):
        yield rotation, _WHOLE
    for prefix, skipped, previous in zip(
        _rotations(word, skip=1), word, _TERMINATOR + word
    ):
        yield prefix, _SKIPS_REPEAT if skipped == previous else _SKIPS


def _rotations(word: str, skip: int) -> list[bytes]:
    """Return the rotation key for each split position, omitting `skip` characters after it."""
    positions = range(len(word) - skip + 1)
    if len(positions) <= _MAX_ROTATION_LENGTH:
        rotations = (
            f"{word[pos + skip :]}{_TERMINATOR}{word[:pos]}" for pos in positions
        )
        return [rotation.encode("utf-8", "surrogatepass") for rotation in rotations]
    prefix_hashes = _prefix_digests(word)
    suffix_hashes = _prefix_digests(word[::-1])[::-1]
    return [suffix_hashes[pos + skip] + prefix_hashes[pos] for pos in positions]


def _prefix_digests(word: str) -> list[bytes]:
    """Return a 128-bit digest of each prefix, from the empty string to the full word."""
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _aggregate_neighbours(index: DataFrame) -> DataFrame:
    """For each `rank` with neighbours, return `n_near` and the `best` rank, including its own."""
    prefix_window = Window.partitionBy("prefix")
    role = col("role")

    def count_roles(*roles: int) -> Column:
        return count_if(role.isin(*roles)).over(prefix_window)

    n_substitutions = count_roles(_SKIPS, _SKIPS_REPEAT) - 1
    n_neighbours = (
        when(role == _WHOLE, count_roles(_SKIPS))
        .when(role == _SKIPS, n_substitutions + count_roles(_WHOLE))
        .otherwise(n_substitutions)
    )
    return (
        index.select(
            "rank",
            n_neighbours.alias("near"),
            F.min("rank").over(prefix_window).alias("best"),
        )
        .where(col("near") > 0)
        .groupBy("rank")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping.

    Frequencies grow geometrically along a chain of forms, so chains are short and need few passes.
    """
    while True:
        joined = stage(
            join_aggregated(edges, edges.toDF("root", "onward"), ["root"], "left")
        )
        edges = joined.select("word", coalesce("onward", "root").alias("root"))
        if joined.where(isnotnull("onward")).isEmpty():
            return edges

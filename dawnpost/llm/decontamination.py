"""Benchmark contamination detection using a word-level Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A-Z are lowercased, and words are split
on non-alphanumeric ASCII characters. The automaton runs on word ids from the benchmark vocabulary,
so a window needs at most one state per word, and only whole words match.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from dawnpost.llm.arrays import (
    TextArray,
    changes,
    sizes_to_offsets,
    expand_ranges,
    segment_sum,
)
from dawnpost.llm.automaton import NO_MATCH, AhoCorasickAutomaton
from dawnpost.llm.frames import attach, make_text_udf, sanitized_text
from dawnpost.llm.mapped import Arrays, mapped, share

_PASSAGES_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_TYPE}"
_SPACE = 32
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_SLICE_BYTES = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    bytes_per_automaton: int = 32 << 20,
) -> DataFrame:
    """Match texts against benchmark windows and add `n_words`, `n_hit`, `item_ids` and `passages`.

    `benchmark` has `item_id` and the text columns in `fields`, such as question and answer. A
    window is `window` consecutive words of one field, or the whole field if it is shorter. `n_hit`
    counts the words covered by any match. `item_ids` lists the matched items, sorted as strings.
    `passages` are the maximal runs of matched words, with code point offsets into the original text.

    Texts of any length are scanned once, without a shuffle. The automaton is built on the driver
    and takes up to 25 times the benchmark's size in memory. `bytes_per_automaton` limits this: a
    larger benchmark is sharded across several automata, which all run in the same pass.

    Null and empty texts have no words in either input. Items with a null id still match but are not
    listed. Duplicate items count once, and duplicate documents are preserved. An empty benchmark
    matches nothing, and empty input returns no rows. Existing columns with the output names are
    overwritten; all others pass through.
    """
    spark = docs.sparkSession
    texts = explode(array(*(col(field).cast("string") for field in fields)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("text"))
    items = items.select("item_id", sanitized_text().alias("text")).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / bytes_per_automaton)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    shards = (items.where(shard_id == index).toArrow() for index in range(num_shards))
    names = [share(spark, _compile_benchmark(shard, window)) for shard in shards]
    scan_udf = make_text_udf(
        spark,
        _SCHEMA,
        lambda batch: _scan(batch, _load_benchmark_indexes(*names)),
        _SLICE_BYTES,
    )
    return attach(docs, scan_udf(sanitized_text()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents whose text contains a benchmark window, leaving all columns unchanged."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, window)
        .where(col("n_hit") == 0)
        .select("row.*")
    )


def _tokenize(texts: TextArray) -> tuple[TextArray, np.ndarray, np.ndarray]:
    """Return the normalised words, their starting byte offsets, and the per-text word offsets."""
    normalized = texts.translated(_NORMALIZATION_TABLE)
    words, starts = normalized.runs(normalized.data != _SPACE)
    return words, starts, np.searchsorted(starts, texts.offsets)


def _compile_benchmark(items: pa.Table, window: int) -> Arrays:
    """Build the automaton, vocabulary and pattern-to-item inverted index for the items' windows."""
    words, _, offsets = _tokenize(TextArray.of(items["text"]))
    unique_words, symbols = words.distinct()
    word_counts = np.diff(offsets)
    window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), window_counts)
    windows = (
        expand_ranges(offsets[:-1], window_counts),
        np.minimum(word_counts, window)[item_indices],
    )
    automaton, patterns = AhoCorasickAutomaton.of(symbols, *windows)

    has_id = items["item_id"].is_valid().to_numpy()[item_indices]
    postings = np.unique(patterns[has_id] << 32 | item_indices[has_id])
    vocabulary = TextArray.of(unique_words)
    ids = TextArray.of(items["item_id"])
    return vars(automaton) | {
        "word_bytes": vocabulary.data,
        "word_offsets": vocabulary.offsets,
        "id_bytes": ids.data,
        "id_offsets": ids.offsets,
        "holders": postings.astype(np.int32),
        "holder_offsets": sizes_to_offsets(
            np.bincount(postings >> 32, minlength=len(automaton.lengths))
        ),
    }


class _BenchmarkIndex:
    """Worker-side view of the arrays built by `_compile_benchmark`."""

    def __init__(self, arrays: Arrays):
        arrays = dict(arrays)
        vocabulary = TextArray(arrays.pop("word_bytes"), arrays.pop("word_offsets"))
        self._symbols = {word: symbol for symbol, word in enumerate(vocabulary)}
        self._ids = TextArray(arrays.pop("id_bytes"), arrays.pop("id_offsets"))
        self._holders = arrays.pop("holders")
        self._holder_offsets = arrays.pop("holder_offsets")
        self.automaton = AhoCorasickAutomaton(**arrays)

    def symbols(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            (self._symbols.get(word, NO_MATCH) for word in words), np.int32, len(words)
        )

    def items(
        self, owners: np.ndarray, patterns: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield (text index, item id) for items containing a matched pattern or a suffix pattern.

        `owners` gives the index of the text in which each pattern matched.
        """
        while len(patterns):
            owners, patterns = _distinct_pairs(owners, patterns)
            starts = self._holder_offsets[patterns]
            counts = self._holder_offsets[patterns + 1] - starts
            matches = _distinct_pairs(
                np.repeat(owners, counts), self._holders[expand_ranges(starts, counts)]
            )
            yield from (
                (text_index, self._ids[item].decode())
                for text_index, item in zip(*matches)
            )
            patterns = self.automaton.shorter[patterns]
            owners = owners[patterns != NO_MATCH]
            patterns = patterns[patterns != NO_MATCH]


@lru_cache(maxsize=1)
def _load_benchmark_indexes(*names: str) -> list[_BenchmarkIndex]:
    return list(map(_BenchmarkIndex, mapped(*names)))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


def _scan(texts: TextArray, benchmarks: list[_BenchmarkIndex]) -> tuple[Sequence, ...]:
    words, starts, offsets = _tokenize(texts)
    unique_words, word_ids = words.distinct()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # Leave a gap after each text so that matches cannot cross text boundaries.
    positions = np.arange(len(words)) + text_indices
    symbols = np.full(len(words) + len(texts), NO_MATCH, np.int32)

    match_lengths = np.zeros(len(words), np.int32)
    item_ids = [set() for _ in range(len(texts))]
    for benchmark in benchmarks:
        symbols[positions] = benchmark.symbols(unique_words)[word_ids]
        patterns = benchmark.automaton.scan(symbols)[positions]
        ends = np.flatnonzero(patterns != NO_MATCH)
        match_lengths[ends] = np.maximum(
            match_lengths[ends], benchmark.automaton.lengths[patterns[ends]]
        )
        for text_index, item_id in benchmark.items(text_indices[ends], patterns[ends]):
            item_ids[text_index].add(item_id)

    is_hit = np.minimum.accumulate((positions - match_lengths)[::-1])[::-1] < positions
    hits = np.flatnonzero(is_hit)
    is_passage_start = changes(positions[hits] - np.arange(len(hits)))
    first = hits[is_passage_start]
    last = hits[np.roll(is_passage_start, -1)]
    byte_offsets = (
        starts[first],
        starts[last] + words.offsets[last + 1] - words.offsets[last],
    )
    owners = text_indices[first]
    passages = pa.StructArray.from_arrays(
        [
            first - offsets[owners],
            last - first + 1,
            *_to_code_point_offsets(texts, owners, byte_offsets),
        ],
        ["first_word", "n_words", "start", "end"],
    )
    return (
        np.diff(offsets),
        segment_sum(is_hit.astype(np.int64), offsets),
        list(map(sorted, item_ids)),
        pa.ListArray.from_arrays(np.searchsorted(first, offsets), passages),
    )


def _to_code_point_offsets(
    texts: TextArray, owners: np.ndarray, byte_offsets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Convert buffer byte offsets to code point offsets within the texts indexed by `owners`."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    base, *char_offsets = (
        pos - np.searchsorted(continuations, pos)
        for pos in (texts.offsets[owners], *byte_offsets)
    )
    return [offsets - base for offsets in char_offsets]

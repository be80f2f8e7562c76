"""Order MinHash fingerprints (Marcais et al., 2019), implemented with built-in Spark functions.

A k-mer is a sequence of k consecutive words, and each occurrence of a k-mer is a distinct element.
Each fingerprint slot ranks the elements randomly, selects the lowest few, sorts them by position in
the text, and hashes their k-mers as a tuple. Two texts match in a slot only if they contain those
elements in the same order, so reordered text counts as an edit.

Rankings are generated by hashing every element to a random slot over multiple rounds. Each such
assignment is an arrival, and earlier arrivals rank lower within a slot. A long text fills all slots
in a single round, so the cost is not multiplied by the number of slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dawnpost.llm.frames import bind_once

# Thai, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
# Words longer than this many bytes are split into character 8-grams, so that an edit changes only
# the n-grams that overlap it.
_MAX_WORD_LENGTH = 48
_CHAR_NGRAM_PATTERN = r"(?s)(?=(.{8}))."
# A Spark string has fewer than 2**30 words.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Run enough rounds that the expected arrivals per slot are this multiple of the number needed.
_OVERSAMPLING = 4


def add_fingerprints(
    docs: DataFrame, k: int = 2, tuple_size: int = 2, slots: int = 64
) -> DataFrame:
    """Add a `fingerprint` column computed over each full text, without a shuffle.

    Null, empty and blank texts get an empty fingerprint, and identical texts get identical ones.
    Long texts and words are not truncated. Duplicate rows are preserved, and empty input returns no
    rows. An existing `fingerprint` column is overwritten; all others pass through.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(col("text"), k, tuple_size, slots)
    )


def fingerprint(
    text: Column, k: int = 2, tuple_size: int = 2, slots: int = 64
) -> Column:
    """Return an ascending array of integers, each packing a slot index (high bits) and its hash.

    Case and whitespace differences are ignored. The leading k-mers are shorter than k, so a single
    word is enough. In the rare case that a slot receives no arrivals, it is omitted.
    """
    if slots not in (16, 32, 64, 128, 256):
        raise ValueError("slots must be a power of two from 16 to 256")
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)

    def fingerprint_kmers(kmers: Column) -> Column:
        arrivals = _generate_arrivals(kmers, slots, _OVERSAMPLING * tuple_size * slots)
        hashes = bind_once(
            arrivals, lambda ranked: _tuple_hashes(ranked, kmers, slots, tuple_size)
        )
        return when(size(kmers) > 0, hashes).otherwise(array().cast("array<int>"))

    return bind_once(
        bind_once(
            bind_once(words, _split_long_words), lambda tokens: _hash_kmers(tokens, k)
        ),
        fingerprint_kmers,
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of slots in which two fingerprints match, or 1 if both are empty."""
    slots = greatest(size(first), size(second))
    return coalesce(try_divide(size(array_intersect(first, second)), slots), lit(1.0))


def fingerprint_to_hex(values: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    digits = transform(
        values, lambda value: lpad(F.hex(value.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _split_long_words(words: Column) -> Column:
    def is_long(word: Column) -> Column:
        return octet_length(word) > _MAX_WORD_LENGTH

    def split_word(word: Column) -> Column:
        ngrams = regexp_extract_all(word, lit(_CHAR_NGRAM_PATTERN), 1)
        return when(is_long(word), ngrams).otherwise(array(word))

    return when(
        exists(words, is_long), flatten(transform(words, split_word))
    ).otherwise(words)


def _hash_kmers(words: Column, k: int) -> Column:
    """Hash the k-mer ending at each word, reserving the low bits for its position."""

    def hash_kmer(word: Column, position: Column) -> Column:
        preceding = (get(words, position - distance) for distance in range(1, k))
        return xxhash64(word, *preceding).bitwiseAND(~_POSITION_MASK)

    return transform(words, hash_kmer)


def _run_starts(sorted_values: Column, low_bits: int) -> Column:
    """Return the indices where the bits above `low_bits` change in a non-empty sorted array."""

    def is_run_start(index: Column) -> Column:
        diff = shiftright(
            sorted_values[index].bitwiseXOR(get(sorted_values, index - 1)), low_bits
        )
        return ~diff.eqNullSafe(0)

    return F.filter(sequence(lit(0), size(sorted_values) - 1), is_run_start)


def _occurrence_numbers(sorted_kmers: Column) -> Column:
    """Return each k-mer's zero-based occurrence number, given k-mers sorted by hash and position."""

    def enumerate_runs(starts: Column) -> Column:
        def enumerate_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(sorted_kmers))
            return sequence(lit(0), end - start - 1, lit(1))

        return flatten(transform(starts, enumerate_run))

    return bind_once(_run_starts(sorted_kmers, _POSITION_BITS), enumerate_runs)


def _generate_arrivals(kmers: Column, slots: int, min_arrivals: int) -> Column:
    """Generate at least `min_arrivals` sorted arrivals, packed as (slot, round, hash, position)."""
    round_bits = (min_arrivals - 1).bit_length()
    round_shift = _slot_shift(slots) - round_bits
    hash_mask = ~((1 << round_bits) - 1 << round_shift | _POSITION_MASK)
    rounds = sequence(lit(0), ceil(min_arrivals / size(kmers)) - 1)

    def generate_rounds(elements: Column, occurrences: Column) -> Column:
        def generate_round(shifted_round: Column) -> Column:
            def pack_arrival(element: Column, index: Column) -> Column:
                digest = xxhash64(
                    element.bitwiseAND(~_POSITION_MASK),
                    occurrences[index],
                    shifted_round,
                )
                fixed_bits = shifted_round.bitwiseOR(element.bitwiseAND(_POSITION_MASK))
                return digest.bitwiseAND(hash_mask).bitwiseOR(fixed_bits)

            return transform(elements, pack_arrival)

        shifted_rounds = transform(
            rounds, lambda round_index: shiftleft(round_index, round_shift)
        )
        return sort_array(flatten(transform(shifted_rounds, generate_round)))

    sorted_kmers = sort_array(
        transform(kmers, lambda kmer, position: kmer.bitwiseOR(position))
    )
    return bind_once(
        sorted_kmers,
        lambda values: bind_once(
            _occurrence_numbers(values), lambda n: generate_rounds(values, n)
        ),
    )


def _tuple_hashes(
    arrivals: Column, kmers: Column, slots: int, tuple_size: int
) -> Column:
    slot_mask = -1 << _slot_shift(slots)

    def hash_slot(start: Column) -> Column:
        slot = arrivals[start].bitwiseAND(slot_mask)
        candidates = F.slice(arrivals, start + 1, tuple_size)
        selected = F.filter(
            candidates, lambda arrival: arrival.bitwiseAND(slot_mask) == slot
        )
        positions = sort_array(
            transform(
                selected, lambda arrival: arrival.bitwiseAND(_POSITION_MASK).cast("int")
            )
        )
        digest = xxhash64(transform(positions, lambda position: kmers[position]))
        return shiftright(slot.bitwiseOR(digest.bitwiseAND(~slot_mask)), 32).cast("int")

    return transform(_run_starts(arrivals, _slot_shift(slots)), hash_slot)


def _slot_shift(slots: int) -> int:
    return 64 - (slots - 1).bit_length()

"""Detect near-duplicate events within a slot (the same user and start time).

Similarity is the Jaccard index of two titles' words. The result is exact, but avoids an all-pairs
comparison in slots with many events:

- Similar titles share two of their rarest words, so only those signatures are looked up (prefix
  filtering). Long titles have too many pairs of rare words and are indexed by single words instead.
- Among events that differ only in words unique to them, only the first can be a best match.
- Short posting lists are probed first. An event probes a longer list only if that list could still
  improve on its best match (Xiao, Wang, Lin and Shang, ICDE 2009). Long lists are split into tiles
  the size of a short list, which are processed by different tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dawnpost import scratch
from dawnpost.functions.columns import with_columns_evaluated_once
from dawnpost.functions.words import words
from dawnpost.skew import split_large_groups

MAX_SHORT_LIST_SIZE = 64

_SLOT_KEY = ["user_id", "start_utc"]
_WORD_KEY = [*_SLOT_KEY, "word"]
_SIGNATURE_KEY = [*_SLOT_KEY, "signature"]
_POSTING_LIST_KEY = [*_SIGNATURE_KEY, "match_rarer"]
# Titles with up to this many words are indexed by word pairs.
_MAX_SHORT_TITLE_WORDS = 16


def _shared_words(events: DataFrame) -> DataFrame:
    """Return each `event` with its `n_words` and the words `shared` in its slot, rarest first."""
    event_words = scratch.checkpoint(
        events.withColumn("words", words(col("summary"))).select(
            *_SLOT_KEY,
            struct("source_pos", "event_id", "calendar_id").alias("event"),
            size("words").alias("n_words"),
            "words",
        )
    ).withColumn("word", explode("words"))
    shared_word_counts = event_words.groupBy(*_WORD_KEY).count().where(col("count") > 1)
    return (
        event_words.join(scratch.stage(shared_word_counts), _WORD_KEY)
        .groupBy(*_SLOT_KEY, "event", "n_words")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("shared"))
    )


def _similarity_upper_bound(match_rarer: Column | int) -> Column:
    """Return the maximum similarity of titles with `rarer` and `match_rarer` unmatched words."""
    return (col("n_words") - col("rarer")) / (col("n_words") + match_rarer)


def _explode_signatures(
    titles: DataFrame, min_similarity: float, emit_pairs: Column, emit_singles: Column
) -> DataFrame:
    """Emit one row per `signature`: a word or word pair that may be the rarest shared with a match.

    The title's other words before the signature's last are then unmatched; `rarer` counts them.
    """
    n_words = col("n_words")
    shared = col("shared")
    n_unshared = n_words - size(shared)

    def can_skip(n_skipped: Column) -> Column:
        return (n_words - n_unshared - n_skipped) / n_words >= min_similarity

    def build_signature(n_skipped: Column, *signature_words: Column) -> Column:
        signature = concat_ws(" ", *signature_words)
        return struct(
            signature.alias("signature"), (n_unshared + n_skipped).alias("rarer")
        )

    def build_pair_signatures(last_word: Column, index: Column) -> Column:
        return transform(
            F.slice(shared, 1, index),
            lambda word: build_signature(index - 1, word, last_word),
        )

    # A very short title can match on a single common word, in which case no word pair is shared.
    emit_singles = emit_singles | (1 / n_words >= min_similarity)
    single_prefix = F.filter(shared, lambda _, index: emit_singles & can_skip(index))
    pair_prefix = F.filter(shared, lambda _, index: emit_pairs & can_skip(index - 1))
    singles = transform(single_prefix, lambda word, index: build_signature(index, word))
    return titles.select(
        "*",
        inline(concat(singles, flatten(transform(pair_prefix, build_pair_signatures)))),
    )


def _best_matches(pairs: DataFrame, previous_best: DataFrame | None) -> DataFrame:
    def compute_jaccard(overlap: Column) -> Column:
        return overlap / (col("n_words") + col("match_n_words") - overlap)

    similarity = col("similarity")
    threshold = col("bar")
    max_overlap = least(
        *(col(f"{own}n_words") - col(f"{own}rarer") for own in ("", "match_"))
    )
    is_candidate = (col("match") < col("event")) & (
        compute_jaccard(max_overlap) >= threshold
    )
    n_common = size(array_intersect("shared", "match_shared"))
    scored_pairs = (
        with_columns_evaluated_once(pairs.where(is_candidate), common=n_common)
        .withColumn("similarity", compute_jaccard(col("common")))
        .where(similarity >= threshold)
        .select("user_id", "event", "match", similarity)
    )
    return (
        (
            scored_pairs
            if previous_best is None
            else scored_pairs.unionByName(previous_best)
        )
        .groupBy("user_id", "event")
        .agg(F.min(struct(-similarity, "match", similarity)).alias("best"))
        .select("user_id", "event", "best.match", "best.similarity")
    )


def _in_tiles(probes: DataFrame, postings: DataFrame, tile_size: int) -> DataFrame:
    """Join probes to long posting lists that could meet their threshold (`bar`), salted by tile."""
    n_tiles = ceil(count("*") / tile_size)
    tile_counts = scratch.stage(
        postings.groupBy(*_POSTING_LIST_KEY).agg(n_tiles.alias("tiles"))
    )
    candidates = probes.join(tile_counts, _SIGNATURE_KEY).where(
        _similarity_upper_bound(col("match_rarer")) >= col("bar")
    )
    all_tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    tile_id = pmod(xxhash64("match"), "tiles")
    salted_postings = (
        postings.join(tile_counts, _POSTING_LIST_KEY)
        .withColumn("tile", tile_id)
        .drop("tiles")
    )
    return candidates.withColumn("tile", all_tile_ids).join(
        salted_postings, [*_POSTING_LIST_KEY, "tile"]
    )


def near_duplicate_events(
    events: DataFrame,
    min_similarity: float = 0.6,
    short_list: int = MAX_SHORT_LIST_SIZE,
) -> DataFrame:
    """Return each near-duplicate event with the most similar preceding event in its slot.

    Events are ordered by `source_pos` and then `event_id`. Ties resolve to the first in that order.
    """
    can_match = size("shared") / col("n_words") >= min_similarity
    titles = scratch.checkpoint(_shared_words(events).where(can_match))
    representatives = titles.groupBy(*_SLOT_KEY, "n_words", "shared").agg(
        F.min("event").alias("match")
    )
    n_words = col("n_words")
    is_short = n_words <= _MAX_SHORT_TITLE_WORDS
    postings = _explode_signatures(
        representatives, min_similarity, is_short, ~is_short
    ).withColumnsRenamed(
        {name: f"match_{name}" for name in ("n_words", "shared", "rarer")}
    )
    short_title_bound = _MAX_SHORT_TITLE_WORDS / n_words
    long_title_bound = n_words / (_MAX_SHORT_TITLE_WORDS + 1)
    probes = _explode_signatures(
        titles,
        min_similarity,
        short_title_bound >= min_similarity,
        long_title_bound >= min_similarity,
    ).withColumn("bar", lit(min_similarity))

    max_list_size = short_list
    short_postings, long_postings = split_large_groups(
        scratch.checkpoint(postings), _POSTING_LIST_KEY, max_list_size
    )
    best_matches = _best_matches(probes.join(short_postings, _SIGNATURE_KEY), None)
    while long_postings is not None:
        max_list_size *= 8
        current_postings, long_postings = split_large_groups(
            scratch.checkpoint(long_postings), _POSTING_LIST_KEY, max_list_size
        )
        best_matches = scratch.stage(best_matches)
        updated_probes = probes.join(
            best_matches.drop("match"), ["user_id", "event"], "left"
        )
        updated_probes = updated_probes.withColumn(
            "bar", coalesce("similarity", "bar")
        ).drop("similarity")
        best_matches = _best_matches(
            _in_tiles(updated_probes, current_postings, short_list), best_matches
        )

    return best_matches.select(
        "user_id",
        "event.calendar_id",
        "event.event_id",
        col("match.calendar_id").alias("match_calendar_id"),
        col("match.event_id").alias("match_event_id"),
        "similarity",
    )

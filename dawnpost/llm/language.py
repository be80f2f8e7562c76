"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman).

Text is normalized to lowercase letters, with each run of other characters collapsed to one space.
Four 16-bit symbols are packed into a 64-bit n-gram, with the last symbol in the lowest bits, so
contexts and lower-order n-grams can be extracted with shifts and masks.

No n-grams are pruned. Spark derives all orders from the full counts and shards them by context.
Each shard is written as a file of sorted hash arrays that workers memory-map, so texts are scored
without a shuffle regardless of model size.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    crc32,
    lit,
    median,
    posexplode,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dawnpost import scratch
from dawnpost.llm.arrays import TextArray, changes, mix64, expand_ranges, segment_sum
from dawnpost.llm.frames import (
    attach,
    configure_executors,
    stage,
    make_text_udf,
    sanitized_text,
)
from dawnpost.llm.mapped import (
    Arrays,
    mapped,
    serialize_arrays,
    share_serialized_arrays,
)
from dawnpost.session import run_concurrently

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_SYMBOL_BITS = 16
_SPACE = 32
_DISCOUNT = 0.75
_SLICE_BYTES = 1 << 21
# Languages with fewer held-out texts have too little data to calibrate rejection.
_MIN_CALIBRATION_TEXTS = 10
_FOLDS = 5
_NO_FOLD = -1
_INVERSE_TEMPERATURES = np.geomspace(0.02, 2, 21)
# Histogram bins per bit for quantiles. Binning keeps their state independent of corpus size.
_STEPS = 1_000
# Losses are summed as integer multiples of this unit, so the sum is order-independent.
_LOSS_UNIT = 1e-8
_SCORES_SCHEMA = (
    "language int, digest long, entropy double, scatter double, losses array<long>"
)
_SCHEMA = (
    "nearest_language string, cross_entropy double, confidence double, rejected boolean"
)


@cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Return a code-point-to-symbol table and a mask of letter symbols (not combining marks)."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    is_alpha = np.strings.isalpha(code_points.view("U1"))
    # Hash letters that do not fit in 16 bits into the unused surrogate range.
    symbols = np.where(is_alpha, 0xD800 + code_points % 0x800, _SPACE).astype(np.uint16)
    for code_point in range(1 << _SYMBOL_BITS):
        if is_alpha[code_point] or unicodedata.category(chr(code_point)).startswith(
            "M"
        ):
            symbols[code_point] = ord(chr(code_point).lower()[0])
    is_letter = np.zeros(1 << _SYMBOL_BITS, bool)
    is_letter[symbols[is_alpha]] = True
    return symbols, is_letter


def extract_ngrams(texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, per-text offsets, and which texts have letters."""
    symbol_table, is_letter = _build_alphabet()
    code_points, byte_offsets = texts.code_points()
    starts = np.searchsorted(byte_offsets, texts.offsets)
    symbols = np.insert(symbol_table.take(code_points), starts[1:], _SPACE)
    keep = symbols != _SPACE
    keep[1:] |= symbols[:-1] != _SPACE
    keep = np.flatnonzero(keep)
    symbols = symbols[keep]
    offsets = np.searchsorted(keep, starts + np.arange(len(starts)))

    ngrams = symbols.astype(np.uint64)
    lagged = symbols
    for lag in range(1, _NGRAM_ORDER):
        lagged = np.append(np.uint16(_SPACE), lagged)
        lagged[offsets] = _SPACE
        lagged = lagged[:-1]
        ngrams |= lagged.astype(np.uint64) << _SYMBOL_BITS * lag
    return ngrams, offsets, segment_sum(is_letter.take(symbols), offsets)


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)


def _build_lookup_table(
    name: str, keys: np.ndarray, languages: np.ndarray, values: np.ndarray
) -> Arrays:
    """Build a lookup table of per-language values, sorted by key hash."""
    hashes = mix64(keys)
    sort_idx = np.argsort(hashes)
    columns = {
        "hashes": hashes,
        "languages": languages,
        "values": values.astype(np.float32),
    }
    return {f"{name} {column}": array[sort_idx] for column, array in columns.items()}


def _lookup_entries(
    shard: Arrays, name: str, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key index, language and value of every lookup table entry matching `keys`."""
    hashes = shard[f"{name} hashes"]
    key_hashes = mix64(keys)
    starts = np.searchsorted(hashes, key_hashes)
    counts = np.searchsorted(hashes, key_hashes, "right") - starts
    entry_idx = expand_ranges(starts, counts)
    key_idx = np.repeat(np.arange(len(keys)), counts)
    return (
        key_idx,
        shard[f"{name} languages"][entry_idx],
        shard[f"{name} values"][entry_idx],
    )


def _smooth_counts(counts: pa.Table) -> pa.Table:
    """Build a serialized shard of discounted probabilities and backoff weights for each order."""
    shard = {
        "number": counts["shard"].to_numpy()[:1],
        "without": counts["without"].to_numpy()[:1],
    }
    columns = [counts[name].to_numpy() for name in ("gram", "language", "seen")]
    for order in range(1, _NGRAM_ORDER + 1):
        row_idx = np.flatnonzero(counts["order"].to_numpy() == order)
        row_idx = row_idx[np.lexsort([column[row_idx] for column in columns[:2]])]
        ngrams, languages, freqs = (column[row_idx] for column in columns)
        ngrams = ngrams.view(np.uint64)
        is_new_context = changes(ngrams >> _SYMBOL_BITS) | changes(languages)
        context_ids = np.cumsum(is_new_context) - 1
        totals = np.bincount(context_ids, freqs)
        weights = np.bincount(context_ids) * _DISCOUNT / totals
        shard |= _build_lookup_table(
            f"shares {order}",
            ngrams,
            languages,
            (freqs - _DISCOUNT) / totals[context_ids],
        )
        shard |= _build_lookup_table(
            f"weights {order}",
            ngrams[is_new_context] >> _SYMBOL_BITS,
            languages[is_new_context],
            weights,
        )
    return pa.table({"content": [serialize_arrays(shard)]})


@dataclass(frozen=True)
class _Calibration:
    """Language labels with confidence and rejection parameters fitted on held-out texts."""

    languages: list[str]
    usual: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    @classmethod
    def of(cls, languages: list[str]) -> Self:
        return cls(languages, np.full(len(languages), np.inf))

    def decide(
        self, entropies: np.ndarray, lengths: np.ndarray
    ) -> tuple[Sequence, ...]:
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_blank = lengths == 0
        confidence = np.exp(
            _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
        )
        return (
            np.where(
                is_blank, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            pa.array(min_entropy, mask=is_blank),
            np.where(is_blank, 0.0, confidence),
            is_blank
            | (
                (min_entropy - self.usual[best_idx]) / _entropy_std_scale(lengths)
                > self.tolerance
            ),
        )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models stored in memory-mapped `files`, sharded by context modulo `n_shards`.

    The files may contain one set of models per fold; `without` selects the held-out fold.
    """

    judge: _Calibration
    files: tuple[str, ...]
    n_shards: int
    without: int = _NO_FOLD

    @classmethod
    def of(cls, counts: DataFrame, languages: list[str], n_shards: int) -> Self:
        """Build all orders from highest-order n-gram counts (`without`, `lang`, `gram`, `seen`)."""
        levels = [counts.select("without", _language_index(languages), "gram", "seen")]
        for order in range(_NGRAM_ORDER - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            suffix = (
                col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1).alias("gram")
            )
            grouped = levels[-1].groupBy("without", "language", suffix)
            levels.append(grouped.agg(count("*").alias("seen")))
        order_dfs = (
            df.withColumn("order", lit(_NGRAM_ORDER - i)) for i, df in enumerate(levels)
        )
        shard_id = shiftrightunsigned("gram", _SYMBOL_BITS) % n_shards
        sharded_counts = reduce(DataFrame.union, order_dfs).withColumn(
            "shard", shard_id
        )
        shards = sharded_counts.groupBy("without", "shard").applyInArrow(
            _smooth_counts, "content binary"
        )
        files = share_serialized_arrays(shards)
        return cls(_Calibration.of(languages), files, n_shards)

    def chances(self, ngrams: np.ndarray, order: int = _NGRAM_ORDER) -> np.ndarray:
        """Return P(last symbol | context) for each language and n-gram."""
        if order == 0:
            return np.full(
                (len(self.judge.languages), len(ngrams)), 2.0**-_SYMBOL_BITS, np.float32
            )
        suffixes, indices = np.unique(
            _truncate_ngrams(ngrams, order - 1), return_inverse=True
        )
        probs = self.chances(suffixes, order - 1).take(indices, axis=1)

        shard_ids = (ngrams >> _SYMBOL_BITS) % self.n_shards
        sort_idx = np.argsort(shard_ids)
        offsets = np.searchsorted(
            shard_ids[sort_idx], np.arange(self.n_shards + 1, dtype=np.uint64)
        )
        for shard in mapped(*self.files):
            if shard["without"][0] != self.without:
                continue
            [shard_id] = shard["number"]
            ngram_idx = sort_idx[offsets[shard_id] : offsets[shard_id + 1]]
            indices, languages, weights = _lookup_entries(
                shard, f"weights {order}", ngrams[ngram_idx] >> _SYMBOL_BITS
            )
            probs[languages, ngram_idx[indices]] *= weights
            indices, languages, discounted_probs = _lookup_entries(
                shard, f"shares {order}", ngrams[ngram_idx]
            )
            probs[languages, ngram_idx[indices]] += discounted_probs
        return probs

    def cross_entropies(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol by text and language, and symbol counts (0 if no letters)."""
        ngrams, offsets, has_letters = extract_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        neg_log_probs = -np.log2(
            self.chances(encoded.dictionary.to_numpy()), dtype=np.float64
        )
        bits = np.column_stack(
            [segment_sum(row.take(indices), offsets) for row in neg_log_probs]
        )
        lengths = np.diff(offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths * has_letters

    def identify(self, texts: TextArray) -> tuple[Sequence, ...]:
        if not self.judge.languages:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, None, 0.0, True)
            )
        return self.judge.decide(*self.cross_entropies(texts))


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inv_temperature: float
) -> np.ndarray:
    logits = -inv_temperature * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _entropy_std_scale(lengths: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of cross-entropy at each length, relative to long texts."""
    return np.sqrt(1 + 100 / np.maximum(lengths, 1))


def _language_index(languages: list[str]) -> Column:
    return (
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("language")
    )


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split each batch into one sub-batch per distinct value of `column`."""
    for batch in batches:
        for value in batch[column].unique():
            yield batch.filter(pc.equal(batch[column], value))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(_parts(batches, "lang"), "fold"):
        for texts in TextArray.of(batch["text"]).slices(_SLICE_BYTES):
            ngrams, counts = np.unique(extract_ngrams(texts)[0], return_counts=True)
            labels = (
                pa.repeat(batch[name][0], len(ngrams)) for name in ("lang", "fold")
            )
            columns = [*labels, ngrams.view(np.int64), counts]
            yield pa.record_batch(columns, ["lang", "fold", "gram", "seen"])


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count n-grams per language, in total (`seen`) and excluding each fold (`outside`)."""
    partial_counts = labelled.mapInArrow(
        _count_batches, "lang string, fold long, gram long, seen long"
    )
    train_counts = (
        F.sum(when(col("fold") != fold, col("seen"))) for fold in range(_FOLDS)
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("seen").alias("seen"), F.array(*train_counts).alias("outside")
    )


def _score_batches(
    models: LanguageModels, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, "fold"):
        fold_models = replace(models, without=batch["fold"][0].as_py())
        slices = TextArray.of(batch["text"]).slices(_SLICE_BYTES)
        entropies, lengths = map(
            np.concatenate, zip(*map(fold_models.cross_entropies, slices))
        )
        label_idx = np.arange(len(batch)), batch["language"].to_numpy()
        log_probs = [
            _log_posteriors(entropies, lengths, inv_temperature)[label_idx]
            for inv_temperature in _INVERSE_TEMPERATURES
        ]
        # Clip log probabilities so a mislabelled text cannot dominate the fit.
        losses = np.rint(
            -np.maximum(np.column_stack(log_probs), -10) / _LOSS_UNIT
        ).astype(np.int64)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(_INVERSE_TEMPERATURES)
        scores = {
            "language": batch["language"],
            "digest": batch["digest"],
            "entropy": entropies[label_idx],
            "scatter": _entropy_std_scale(lengths),
            "losses": pa.ListArray.from_arrays(offsets, losses.ravel()),
        }
        yield pa.record_batch(scores).filter(lengths > 0)


def _held_out_scores(labelled: DataFrame, models: LanguageModels) -> DataFrame:
    """Compute out-of-fold scores for each distinct text that contains letters."""
    digest = xxhash64("text").alias("digest")
    return (
        labelled.select(_language_index(models.judge.languages), digest, "fold", "text")
        .where(col("language") >= 0)
        .mapInArrow(lambda batches: _score_batches(models, batches), _SCORES_SCHEMA)
        .dropDuplicates(["language", "digest"])
    )


def _fit_calibration(
    calibration: _Calibration, scores: DataFrame, false_rejections: float
) -> _Calibration:
    """Fit the inverse temperature and rejection threshold on the output of `_held_out_scores`."""
    losses = (
        F.sum(col("losses")[i].cast("decimal(20,0)"))
        for i in range(len(_INVERSE_TEMPERATURES))
    )
    stats = scores.groupBy("language").agg(
        count("*").alias("n_texts"),
        (median(rint(col("entropy") * _STEPS)) / _STEPS).alias("usual"),
        F.array(*losses).alias("losses"),
    )
    if not (rows := stats.collect()):
        return calibration
    best_idx = np.argmin(np.sum([row.losses for row in rows], axis=0))
    calibration = replace(calibration, sharpness=float(_INVERSE_TEMPERATURES[best_idx]))
    medians = {
        row.language: row.usual for row in rows if row.n_texts >= _MIN_CALIBRATION_TEXTS
    }
    if not medians:
        return calibration

    baselines = [
        medians.get(language, np.inf) for language in range(len(calibration.languages))
    ]
    deviation = (col("entropy") - lit(baselines)[col("language")]) / col("scatter")
    histogram = (
        scores.where(col("language").isin(*medians))
        .groupBy(ceil(deviation * _STEPS))
        .count()
    )
    bins, n_texts = np.array(sorted(histogram.collect())).T
    rank = np.ceil((1 - false_rejections) * (n_texts.sum() - 1))
    threshold = bins[np.searchsorted(n_texts.cumsum(), rank, "right")] / _STEPS
    return replace(calibration, usual=np.array(baselines), tolerance=float(threshold))


def fit_languages(
    docs: DataFrame, false_rejections: float = 0.005, shard_grams: int = 1_000_000
) -> LanguageModels:
    """Train one model per `lang` value on the full text of all labelled rows.

    N-grams are neither pruned nor sampled; each task builds a shard of about `shard_grams` n-grams.
    Confidence and rejection are calibrated by five-fold cross-validation on all distinct labelled
    texts, targeting a false rejection rate of `false_rejections`. Including the five sets of fold
    models, each n-gram uses up to 150 bytes of disk per executor. The models remain available for
    the lifetime of the Spark application.

    Null texts and texts without letters are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= false_rejections <= 1:
        raise ValueError(
            f"false_rejections must be from 0 to 1, not {false_rejections}"
        )
    spark = docs.sparkSession
    configure_executors(spark)
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    # Assign duplicate texts to the same fold to prevent leakage into the held-out scores.
    labelled = labelled.withColumn("fold", crc32("text") % _FOLDS)
    counts = stage(_count_ngrams(labelled))
    vocab_sizes = dict(counts.groupBy("lang").count().collect())
    if not vocab_sizes:
        return LanguageModels(_Calibration.of([]), (), 1)

    # Use an odd shard count so every symbol in a context affects its shard ID.
    n_shards = sum(vocab_sizes.values()) // shard_grams + 1 | 1
    build_models = partial(
        LanguageModels.of, languages=sorted(vocab_sizes), n_shards=n_shards
    )

    def calibrate() -> _Calibration:
        train_counts = counts.select(
            "lang", "gram", posexplode("outside").alias("without", "seen")
        )
        fold_models = build_models(train_counts.dropna())
        scores = scratch.stage(_held_out_scores(labelled, fold_models))
        return _fit_calibration(fold_models.judge, scores, false_rejections)

    full_counts = counts.withColumn("without", lit(_NO_FOLD))
    models, calibration = run_concurrently(
        spark, partial(build_models, full_counts), calibrate
    )
    return replace(models, judge=calibration)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `nearest_language`, `cross_entropy`, `confidence`, `rejected` and `language`.

    The nearest language has the lowest cross-entropy over the full, untruncated text, with ties
    broken by name. `confidence` is its posterior probability among the trained languages. If that
    cross-entropy is still unusually high, the text is `rejected` and its `language` is `und`.

    Null texts and texts without letters get `und` in both language columns and confidence 0, as do
    all texts if no language was trained. Duplicate rows are preserved, and empty input gives empty
    output. Existing output columns are overwritten; all others pass through. No text is shuffled.
    """
    identify_udf = make_text_udf(
        docs.sparkSession, _SCHEMA, models.identify, _SLICE_BYTES
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest_language"))
    return attach(docs, identify_udf(sanitized_text())).withColumn("language", language)

"""Naive pure-Python reference implementations of the operators."""

import bisect
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby
from math import log2
from os.path import commonprefix
from statistics import fmean

import xxhash

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_packed_sequences(packed_chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def reference_remove_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    starts_by_doc = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        text[i : i + window]
        for text, starts in zip(texts, starts_by_doc)
        for i in starts
    )
    for (doc_id, _), text, starts in zip(rows, texts, starts_by_doc):
        duplicate_mask = bytearray(len(text))
        for i in starts:
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), len(text) - len(deduplicated), spans, deduplicated


def reference_find_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= 80 * (len(first) + len(second) - overlap):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        min_doc_id = min(
            (rows[n][0] for n in cluster if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def reference_find_pii(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match):
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_find_contamination(rows, benchmark):
    def tokenize(text):
        return tuple(word.encode().lower() for word in WORD.findall(text or ""))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in benchmark):
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    for doc_id, text in rows:
        words, spans = tokenize(text), [
            word.span() for word in WORD.finditer(text or "")
        ]
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    hit_positions.update(range(i, i + size))
                    item_ids |= ngram_index[words[i : i + size]]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        passages = [
            (run[0], len(run), spans[run[0]][0], spans[run[-1]][1]) for run in runs
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), passages


def reference_score_collocations(rows, max_words, min_count, nested_percent=50):
    """Yield (language, phrase, a, l, r, n, score) for each collocation in (language, text) rows."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )

    candidates = {
        key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count
    }
    nested = {
        (lang, phrase[start:end])
        for (lang, phrase), a in candidates.items()
        for start, end in combinations(range(len(phrase) + 1), 2)
        if end - start < len(phrase)
        and 100 * a >= nested_percent * counts[lang, phrase[start:end]]
    }
    for lang, phrase in candidates.keys() - nested:
        a, splits = counts[lang, phrase], []
        for k in range(1, len(phrase)):
            left = counts[lang, phrase[:k]]
            right = counts[lang, phrase[k:]]
            splits.append((10**6 * a * a // (left * right), k, left, right))
        score, _, left, right = min(splits)
        yield lang, " ".join(phrase), a, left, right, totals[lang], score


def reference_find_spelling_variants(counts, dominance):
    """Yield (word, form, root, n, n_near, form_n) for each word in a word-to-count mapping."""

    def is_one_edit_apart(first, second):
        short, long = sorted([first, second], key=len)
        prefix_len = len(commonprefix([short, long]))
        return (
            first != second
            and long[prefix_len + 1 :]
            == short[prefix_len + (len(short) == len(long)) :]
        )

    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda other: (-counts[other], other), default=word
        )
        if counts[most_frequent] >= dominance * counts[word]:
            forms[word] = most_frequent
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, n, len(neighbors[word]), counts.get(form)


def reference_mask_pii(text):
    while spans := reference_find_pii(text):
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
    return text


def reference_xxhash64(*values):
    """Compute Spark's signed xxhash64 of bytes and 64-bit integers; each hash seeds the next."""
    state = 42
    for value in values:
        encoded = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(encoded, seed=state)
    return state - (state >> 63 << 64)


def reference_fit_kneser_ney(training_rows):
    """Fit on (language, text) rows; return a scorer giving a text's bits per symbol by language."""

    def get_ngrams(text):
        letters = "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        )
        padded = "   " + "".join(f"{word} " for word in letters.split())
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts_by_context = defaultdict(Counter)
    level_ngrams = [
        (lang, ngram) for lang, text in training_rows for ngram in get_ngrams(text)
    ]
    for _ in range(4):
        for lang, ngram in level_ngrams:
            counts_by_context[lang, ngram[:-1]][ngram[-1]] += 1
        level_ngrams = [(lang, ngram[1:]) for lang, ngram in set(level_ngrams)]

    @cache
    def get_probability(lang, ngram):
        lower_order_prob = (
            get_probability(lang, ngram[1:]) if len(ngram) > 1 else 2**-16
        )
        if not (counts := counts_by_context.get((lang, ngram[:-1]))):
            return lower_order_prob
        return (
            max(counts[ngram[-1]] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob
        ) / counts.total()

    def compute_cross_entropies(text):
        ngrams = get_ngrams(text)
        languages = sorted({lang for lang, _ in level_ngrams})
        return {
            lang: -fmean(log2(get_probability(lang, ngram)) for ngram in ngrams)
            for lang in languages
        }

    return compute_cross_entropies

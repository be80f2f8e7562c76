"""Licence scans by looking up the digests of canonical texts, in built-in functions only.

The canonical form drops what the SPDX matching guidelines call insignificant: case, punctuation,
white space, list markers, copyright statements and the choice between equivalent spellings. None of
these is recognised by where a line breaks. Documents and known licences go through the same steps
and are then joined on the SHA-256 of what is left.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from dawnpost.llm.frames import attach_by_key, bind_once, row_key, stage, sanitized_text
from dawnpost.llm.known_licenses import known_licenses
from dawnpost.skew import join_aggregated

# Up to this many digests, at about 100 bytes each, are sent to every executor.
MAX_BROADCAST_DIGESTS = 100_000

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
# Words that begin a notice or belong to a term, and so are no part of a holder's name.
_HOLDER_STOP_WORDS = (
    "act all any distributed everyone is it law licence licenced license licensed may must no not "
    "notice only permission redistribution released shall spdx this treaty use you"
).split()
# From one word to the next, within a paragraph. The limit keeps a flood of signs linear.
_GAP = rf"{_NON_ALPHANUMERIC}{{0,200}}+\n?{_NON_ALPHANUMERIC}{{0,200}}+"
_HOLDER_WORD = rf"(?:{_GAP}(?!(?:{'|'.join(_HOLDER_STOP_WORDS)})\b)[\p{{L}}\p{{N}}]++)"
_SYMBOL = r"(?:©|\(c\))"
_YEAR = rf"{_GAP}(?:\d{{4}}|yyyy|year)\b"
_COPYRIGHT_STATEMENT = (
    rf"(?:copyright(?:[^\p{{L}}\p{{N}}©(]*+{_SYMBOL}|{_HOLDER_WORD}{{0,6}}?{_YEAR})"
    rf"|{_SYMBOL}(?:{_YEAR}|{_GAP}copyright)){_HOLDER_WORD}{{0,32}}+"
)
# A number or letter before a stop or bracket, at the start of a sentence or a clause.
_LIST_MARKER = (
    r"([.:;][^\p{L}\p{N}.:;]*+)(?<=[\s(])(?:\d{1,2}|[a-z]|[ivx]{2,4})(?=[.)](?!\S))"
)
# Spellings that mean the same in a licence, as they read once blanks and hyphens are gone.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}


def normalize_license_text(text: Column) -> Column:
    """The letters and digits that count, with the line breaks still between them."""

    def without_statements(own: Column) -> Column:
        may_hold_one = (
            own.contains("copyright") | own.contains("©") | own.contains("(c)")
        )
        removed = regexp_replace(own, _COPYRIGHT_STATEMENT, ".\n")
        return when(may_hold_one, removed).otherwise(own)

    text = bind_once(lower(concat(lit(". "), text)), without_statements)
    text = regexp_replace(text, _LIST_MARKER, "$1")
    return regexp_replace(
        replace(text, lit("&"), lit("and")), f"{_NON_ALPHANUMERIC}+", ""
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add `text_license`, which the entire text is, and `licenses`, all that it is or states.

    `known` has rows of `license` and `text`, and defaults to the built-in ones. Besides the entire
    text, each paragraph and each line is looked up, which finds a notice within a longer document.
    `licenses` is sorted; where known texts tie, all are listed and `text_license` is the first.

    Null, empty and unknown texts give null and an empty list, and known rows that are null or have
    no letter or digit match nothing. Texts of any length are read whole. Repeated rows stay,
    `doc_id` may be null or shared, and an empty table stays empty. Columns with the added names are
    replaced, and all others pass through.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    lines = normalize_license_text(sanitized_text())
    digests = known.select(
        "license",
        sha2(_normalize_spelling(_remove_newlines(lines)), 256).alias("digest"),
    )
    digests = stage(
        digests.where(col("digest") != sha2(lit(""), 256)).dropna().distinct()
    )

    own_digests = posexplode(bind_once(lines, _compute_digests)).alias("part", "digest")
    units = docs.select(row_key().alias("key"), "text").select("key", own_digests)
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        matches = units.join(broadcast(digests), "digest")
    else:
        matches = join_aggregated(units, digests, ["digest"])
    found = matches.groupBy("key").agg(
        F.min(when(col("part") == 0, col("license"))).alias("text_license"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    return attach_by_key(
        docs,
        found,
        lambda own: struct(
            own["text_license"].alias("text_license"),
            coalesce(own["licenses"], array()).alias("licenses"),
        ),
    )


def _compute_digests(lines: Column) -> Column:
    """The digest of the entire text, and then those of its paragraphs and lines."""

    def of_parts(entire: Column) -> Column:
        parts = array_distinct(concat(split(lines, "\n\n"), split(lines, "\n")))
        # If no spelling changes in the entire text, none does in a part.
        respelt = when(
            entire == _remove_newlines(lines), transform(parts, _remove_newlines)
        ).otherwise(
            transform(parts, lambda part: _normalize_spelling(_remove_newlines(part)))
        )
        return transform(array_prepend(respelt, entire), lambda own: sha2(own, 256))

    return bind_once(_normalize_spelling(_remove_newlines(lines)), of_parts)


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _normalize_spelling(letters: Column) -> Column:
    for spelling, usual in _SPELLING_VARIANTS.items():
        letters = replace(letters, lit(spelling), lit(usual))
    return letters

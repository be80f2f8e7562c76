"""An inverted index of journal lines, and BM25 search over each user's history.

Each day is indexed independently: the index stores its lines and the postings for each word.
Inverse document frequency and average line length are computed per user at query time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from dawnpost.functions.columns import with_columns_evaluated_once, union_by_name
from dawnpost.functions.words import tokenize_words, words
from dawnpost.operators.activity import (
    activity_minutes,
    activity_totals,
    rank_activities,
)
from dawnpost.operators.completions import completed_tasks, order_completions
from dawnpost.operators.days import Days
from dawnpost.operators.digests import DigestRules
from dawnpost.operators.timeline import (
    journal_entries,
    order_timeline,
    stored_events_near,
)
from dawnpost.session import run_concurrently
from dawnpost.skew import by_user, join_aggregated, top_per_key
from dawnpost.sources.tables import Tables

LINE_KEY = ["user_id", "report_date", "section", "pos"]

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# Summation order is nondeterministic, so scores are rounded to this many decimals for ranking.
_DECIMALS = 6


def journal_texts(
    tables: Tables, days: Days, rules: DigestRules = DigestRules()
) -> DataFrame:
    """Return the `text` of each journal line on the covered days, with its `pos` in its section."""

    def build_event_rows(stored_events: DataFrame, sources: DataFrame) -> DataFrame:
        scoped_tables = tables.replacing(calendar_events=stored_events)
        entries = journal_entries(
            scoped_tables, days, rules.day_limits, rules.all_day_offset_hours
        )
        return order_timeline(entries, "local_date", sources=sources)

    def build_completion_rows(completions: DataFrame, sources: DataFrame) -> DataFrame:
        return order_completions(
            completed_tasks(completions, tables.projects, days), sources
        )

    def build_activity_rows(activity_log: DataFrame, sources: DataFrame) -> DataFrame:
        return rank_activities(
            activity_minutes(activity_totals(activity_log, days)), sources
        )

    section_dfs = run_concurrently(
        tables.spark,
        partial(by_user, stored_events_near(tables, days), build_event_rows),
        partial(
            by_user,
            days.near(tables.completions, "completed_utc"),
            build_completion_rows,
        ),
        partial(by_user, days.near(tables.activity_log, "ts_utc"), build_activity_rows),
    )
    text_columns = {
        "day_events": "summary",
        "completed_tasks": "content",
        "time_spent": "activity",
    }
    lines = (
        df.select("user_id", "local_date", lit(section), "pos", column).toDF(
            *LINE_KEY, "text"
        )
        for df, (section, column) in zip(section_dfs, text_columns.items(), strict=True)
    )
    return union_by_name(*lines)


def with_words(lines: DataFrame) -> DataFrame:
    """Add sorted tokens as `words` and their count as `length`, dropping lines with no tokens."""
    tokenized = with_columns_evaluated_once(
        lines, words=sort_array(tokenize_words(col("text")))
    )
    return tokenized.withColumn("length", size("words")).where(col("length") > 0)


def postings(lines: DataFrame) -> DataFrame:
    """Return one row per line and `word`, with its term frequency (`count`) and the line `length`.

    Tokens are already sorted, so counts are computed as run lengths without a shuffle.
    """
    tokens, run_ends = col("words"), col("ends")

    def is_run_end(pos: Column) -> Column:
        return ~get(tokens, pos - 1).eqNullSafe(get(tokens, pos))

    def encode_run(end: Column, i: Column) -> Column:
        count = (end - coalesce(get(run_ends, i - 1), lit(0))).cast("long")
        return struct(get(tokens, end - 1).alias("word"), count.alias("count"))

    with_run_ends = with_columns_evaluated_once(
        lines, ends=F.filter(sequence(lit(1), "length"), is_run_end)
    )
    return with_run_ends.select(
        *LINE_KEY, "length", inline(transform(run_ends, encode_run))
    )


def search_lines(
    lines: DataFrame, index: DataFrame, queries: Sequence[str], max_hits: int
) -> DataFrame:
    """Return the top `max_hits` matching lines per user and query, with BM25 `score` and `rank`.

    Ties are broken by latest date, then section and position. Only postings for the query terms are
    read from `index`. Queries are deduplicated, and a query with no terms returns no rows.
    """
    query = explode(array_distinct(lit(list(queries)).cast("array<string>")))
    terms = lines.sparkSession.range(1).select(query.alias("search"))
    terms = terms.withColumn("word", explode(words(col("search"))))
    query_words = [term.word for term in terms.collect()]
    matched_postings = index.where(col("word").isin(query_words))

    user_stats = lines.groupBy("user_id").agg(
        F.count("*").alias("n"), avg("length").alias("usual")
    )
    doc_freq = col("holding")
    term_stats = (
        matched_postings.groupBy("user_id", "word")
        .agg(F.count("*").alias("holding"))
        .join(user_stats, "user_id")
        .withColumn("rarity", log(1 + (col("n") - doc_freq + 0.5) / (doc_freq + 0.5)))
    )
    term_freq = col("count")
    relative_length = col("length") / col("usual")
    length_norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length)
    scored = (
        join_aggregated(matched_postings, term_stats, ["user_id", "word"])
        .join(broadcast(terms), "word")
        .groupBy(*LINE_KEY, "search")
        .agg(
            F.sum(
                col("rarity")
                * (_SATURATION + 1)
                * term_freq
                / (term_freq + length_norm)
            ).alias("score")
        )
    )
    order = [F.round("score", _DECIMALS).desc(), desc("report_date"), "section", "line"]
    top_hits = top_per_key(
        scored.withColumnRenamed("pos", "line"), ["user_id", "search"], order, max_hits
    )
    ranked = top_hits.withColumnRenamed("pos", "rank").withColumnRenamed("line", "pos")
    # Every hit contains a query term, so prefilter the lines to reduce the join's shuffle.
    candidates = lines.where(col("text").rlike(f"(?i){'|'.join(query_words)}"))
    return ranked.join(candidates, LINE_KEY).select(
        "user_id", "search", "rank", *LINE_KEY[1:], "text", "score"
    )

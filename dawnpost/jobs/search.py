"""Jobs that maintain and query an inverted index of users' journals."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.operators.days import Days, located_users
from dawnpost.operators.digests import DigestRules
from dawnpost.operators.search import (
    LINE_KEY,
    search_lines,
    journal_texts,
    postings,
    with_words,
)
from dawnpost.skew import in_ranges, num_partitions_for
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables

_COLUMNS_BY_PART = {
    "lines": [*LINE_KEY, "length", "text"],
    "postings": [*LINE_KEY, "length", "word", "count"],
}
# Columns that identify a line's position within a day.
_POSITION_COLUMNS = ["user_id", "section", "pos"]


class JournalIndex:
    """An inverted index stored in one table, partitioned by `report_date` and `part`.

    Using one table lets a day's lines and postings update atomically. Each file holds a range of
    users, with postings sorted by word and user so a search can skip nearly all data pages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = OutputTable(spark, folder, ["report_date", "part"])

    def replace_days(self, texts: DataFrame, first: date, last: date) -> None:
        """Overwrite the partitions from `first` through `last` with the lines in `texts`."""
        texts = scratch.stage(texts)
        num_partitions = num_partitions_for(texts.sparkSession, texts.count())
        # Range-partition the lines before tokenizing to avoid shuffling the far more numerous postings.
        partitioned = in_ranges(
            texts, ["report_date"], _POSITION_COLUMNS, num_partitions
        ).drop("_range")
        lines = with_words(partitioned)
        parts = {"lines": lines, "postings": postings(lines)}
        rows = union_by_name(
            *(
                parts[n].select(*_COLUMNS_BY_PART[n], lit(n).alias("part"))
                for n in _COLUMNS_BY_PART
            )
        )
        sort_columns = [*self.table.partition_by, "word", *_POSITION_COLUMNS]
        partitions = [
            p for p in self.table.partitions() if str(first) <= p[0] <= str(last)
        ]
        self.table.replace(rows.sortWithinPartitions(*sort_columns), partitions)

    def read(self, part: str) -> DataFrame:
        """Read the `lines` or `postings` partitions for all dates."""
        partitions = [
            partition for partition in self.table.partitions() if partition[1] == part
        ]
        return self.table.read(partitions).select(*_COLUMNS_BY_PART[part])


def index_journals(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    index_folder: str,
    first: date = date.min,
    last: date = date.max,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Index each user's journals up to their local date at `as_of`, and return daily line counts.

    Covers `first` through `last`, or the full history by default. Dates in that range are
    overwritten atomically, including those that no longer have lines. Other dates are unchanged.
    """
    if last < first:
        raise ValueError(f"the last day {last} is before the first, {first}")
    tables = Tables(spark, input_folder)
    index = JournalIndex(spark, index_folder)
    with scratch.scope(spark):
        days = Days.between(located_users(tables), first, last).up_to(as_of).staged()
        index.replace_days(journal_texts(tables, days, rules), first, last)
    return index.read("lines").groupBy("report_date").agg(count("*").alias("n_lines"))


def search_journals(
    spark: SparkSession,
    searches: Sequence[str],
    index_folder: str,
    hits: int = 10,
    user_id: int | None = None,
) -> DataFrame:
    """Search users' journals for the top `hits` lines per query, optionally filtered by `user_id`."""
    index = JournalIndex(spark, index_folder)
    user_filter = lit(True) if user_id is None else col("user_id") == user_id
    return search_lines(
        *(index.read(part).where(user_filter) for part in _COLUMNS_BY_PART),
        searches,
        hits,
    )

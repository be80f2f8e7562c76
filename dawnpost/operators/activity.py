"""Aggregate tracked time by day, hour and activity.

A span is a deduplicated log row with a non-null activity and a positive duration, regardless of
when it was ingested. It is assigned to the local date on which it starts.

Out-of-range values in the log never fail a job: sums that overflow 64 bits and timestamps after
the year 9999 become null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    hour,
    isnull,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_sum,
    unix_date,
    when,
    zeroifnull,
)

from dawnpost import scratch
from dawnpost.functions.display import minutes
from dawnpost.functions.instants import (
    from_ordinal_seconds,
    instant,
    local_hour_start,
    local_time,
    to_ordinal_seconds,
    seconds,
    seconds_between,
)
from dawnpost.operators.days import USER_DAY, Days, with_local_date
from dawnpost.skew import number_rows

SPAN_COLUMNS = ["user_id", "ts_utc", "activity", "seconds"]
MIN_SHOWN_SECONDS = 6

# Every UTC offset in use is a multiple of 15 minutes.
_QUARTER_HOUR = 900
# Long spans are split into blocks first, so separate tasks can explode them into quarter hours.
_BLOCK_SECONDS = 64 * 86_400


def is_span() -> Column:
    return (
        col("activity").isNotNull() & col("seconds").isNotNull() & (col("seconds") > 0)
    )


def open_end_sentinel() -> Column:
    """Return the sentinel end time for spans that extend past the maximum timestamp."""
    return instant(datetime.max)


def _has_end() -> Column:
    return col("seconds") <= seconds_between(col("ts_utc"), open_end_sentinel())


def span_end() -> Column:
    return when(_has_end(), col("ts_utc") + seconds(col("seconds"))).otherwise(
        open_end_sentinel()
    )


def span_rows(activity_log: DataFrame) -> DataFrame:
    """Return the valid span rows from the log without deduplicating them."""
    return activity_log.where(is_span()).select(*SPAN_COLUMNS)


def local_spans(activity_log: DataFrame, user_locations: DataFrame) -> DataFrame:
    """Return distinct spans for the users in `user_locations`, with `tz` and `local_date`."""
    return with_local_date(span_rows(activity_log).distinct(), user_locations, "ts_utc")


def activity_order() -> list[Column]:
    return [-col("seconds"), col("activity")]


def top_activity() -> Column:
    """Return an aggregate expression that selects the top activity from per-activity totals."""
    sort_key = when(col("activity").isNotNull(), struct(*activity_order()))
    return F.min(sort_key)["activity"]


def activity_totals(activity_log: DataFrame, days: Days) -> DataFrame:
    """Sum `seconds` per user, covered day and activity."""
    spans = days.records(span_rows(activity_log).distinct(), "ts_utc")
    return spans.groupBy(*USER_DAY, "activity").agg(try_sum("seconds").alias("seconds"))


def activity_minutes(
    totals: DataFrame, min_seconds: int = MIN_SHOWN_SECONDS
) -> DataFrame:
    """Keep totals that exceed `min_seconds` or overflowed to null, and add `minutes`."""
    filtered = totals.where(isnull("seconds") | (col("seconds") > min_seconds))
    return filtered.withColumn("minutes", minutes(col("seconds")).cast("double"))


def rank_activities(totals: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Rank activities within each user and day by descending duration."""
    return number_rows(totals, USER_DAY, activity_order(), sources)


def daily_tracked_time(activity_log: DataFrame, user_locations: DataFrame) -> DataFrame:
    """Return `tracked_seconds` and `tz` per user and local date, omitting days without spans."""
    spans = local_spans(activity_log, user_locations)
    return spans.groupBy(*USER_DAY, "tz").agg(
        try_sum("seconds").alias("tracked_seconds")
    )


def hourly_activity(activity_log: DataFrame, user_locations: DataFrame) -> DataFrame:
    """Sum seconds per user, local hour and activity, splitting spans at hour boundaries.

    Spans are split into 15-minute UTC buckets, each of which falls within a single local hour in
    any time zone. A span that ends past the maximum timestamp cannot be split and is counted under
    a null hour.
    """
    start, end, quarter, tz = (col(name) for name in ("first", "end", "quarter", "tz"))
    blocks = sequence(start - start % _QUARTER_HOUR, end - 1, lit(_BLOCK_SECONDS))
    quarters = sequence(
        "block", least(end, col("block") + _BLOCK_SECONDS) - 1, lit(_QUARTER_HOUR)
    )

    def split_into_blocks(condition: Column) -> DataFrame:
        return (
            local_spans(activity_log.where(condition), user_locations)
            .withColumn("first", to_ordinal_seconds(col("ts_utc")))
            .withColumn("end", when(_has_end(), start + col("seconds")))
            .withColumn("block", explode_outer(blocks))
        )

    # An explicit partition count stops AQE from coalescing partitions that are small before explode.
    num_partitions = int(
        user_locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    segments = (
        split_into_blocks(col("seconds") <= _BLOCK_SECONDS)
        .union(
            split_into_blocks(col("seconds") > _BLOCK_SECONDS).repartition(
                num_partitions, *SPAN_COLUMNS, "block"
            )
        )
        .withColumn("quarter", explode_outer(quarters))
        .withColumn(
            "hour_start_utc", local_hour_start(from_ordinal_seconds(quarter), tz)
        )
    )
    overlap_seconds = least(end, quarter + _QUARTER_HOUR) - greatest(start, quarter)
    local_ts = local_time(col("hour_start_utc"), tz)
    return (
        segments.groupBy("user_id", "tz", "hour_start_utc", "activity")
        .agg(try_sum(coalesce(overlap_seconds, "seconds")).alias("seconds"))
        .select(
            "user_id",
            "hour_start_utc",
            "activity",
            local_ts.cast("date").alias("local_date"),
            hour(local_ts).cast("long").alias("local_hour"),
            "seconds",
        )
    )


def unusual_days(
    daily_totals: DataFrame,
    baseline_days: int = 14,
    min_baseline: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag outliers in daily tracked time against a trailing baseline of the user's tracked days.

    A day is unusual if it is more than `z_threshold` standard deviations from the baseline mean.
    The window runs over one row per user and day, so high-volume users do not cause skew.
    """
    baseline_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("local_date"))
        .rangeBetween(-baseline_days, -1)
    )
    tracked = col("tracked_seconds")
    stddev = col("baseline_sd")
    n_baseline = count("*").over(baseline_window)
    has_baseline = n_baseline >= min_baseline
    is_outlier = (stddev > 0) & (
        F.abs(tracked - col("baseline_mean")) > z_threshold * stddev
    )
    return daily_totals.select(
        *USER_DAY,
        tracked,
        n_baseline.alias("n_baseline"),
        when(has_baseline, avg(tracked).over(baseline_window)).alias("baseline_mean"),
        when(has_baseline, stddev_samp(tracked).over(baseline_window)).alias(
            "baseline_sd"
        ),
    ).withColumn("is_unusual", coalesce(is_outlier, lit(False)))


def reconcile_reports(
    reports: DataFrame, activity_log: DataFrame, user_locations: DataFrame
) -> DataFrame:
    """Return activities whose totals differ between the time service's daily report and the log.

    Only days with report rows are compared. A total is null if that source lacks the activity.
    """
    reports = scratch.stage(
        reports.join(user_locations, "user_id", "left_semi").select(
            "user_id",
            col("report_date").alias("local_date"),
            "activity",
            col("seconds").alias("reported"),
        )
    )
    spans = Days.listed(user_locations, reports).records(
        span_rows(activity_log).distinct(), "ts_utc"
    )
    # Sum as decimals so that totals exceeding 64 bits can still be compared.
    duration_cols = "reported", "seconds"
    sums = (
        F.sum(col(name).cast("decimal(19,0)")).alias(name) for name in duration_cols
    )
    difference = zeroifnull("reported") - zeroifnull("seconds")
    return (
        reports.dropna()
        .unionByName(spans, allowMissingColumns=True)
        .groupBy("user_id", col("local_date").alias("report_date"), "activity")
        .agg(*sums)
        .where(difference != 0)
        .select(
            "user_id",
            "report_date",
            "activity",
            col("reported").try_cast("long").alias("reported_seconds"),
            col("seconds").try_cast("long").alias("logged_seconds"),
            difference.try_cast("long").alias("difference"),
        )
    )

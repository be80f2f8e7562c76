"""Historical aggregations: weekly summaries and days affected by late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    lit,
    unix_date,
    weekday,
    zeroifnull,
)

from dawnpost.functions.columns import union_by_name, sum_or_null
from dawnpost.functions.instants import local_date, week_start
from dawnpost.operators.activity import SPAN_COLUMNS, is_span, local_spans, top_activity
from dawnpost.operators.completions import completion_counts, timed_completions
from dawnpost.operators.days import USER_DAY, Days, with_local_date


def weekly_review(
    events: DataFrame,
    completions: DataFrame,
    activity_log: DataFrame,
    user_locations: DataFrame,
) -> DataFrame:
    """Aggregate events, completions and tracked time per user and local week that has records.

    A day is active if it has a completion or a span. `seconds_change` is the week-over-week change
    in tracked time, and is null if the previous week has no records.
    """
    weekday_bit = call_function("shiftleft", lit(1), weekday("local_date")).alias(
        "active"
    )
    records = union_by_name(
        with_local_date(events, user_locations, "start_utc").select(
            *USER_DAY, lit(1).alias("n_events")
        ),
        completion_counts(completions, user_locations).select("*", weekday_bit),
        local_spans(activity_log, user_locations).select("*", weekday_bit),
    )
    week_key = ["user_id", "week_start"]
    metric_cols = ["n_events", "n_completed", "seconds"]
    sum_exprs = [sum_or_null(name).alias(name) for name in metric_cols]
    active_days_mask = bit_or("active").alias("active")
    previous_week = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        records.fillna(0, metric_cols)
        .withColumn("week_start", week_start(col("local_date")))
        .groupBy(*week_key, "activity")
        .agg(*sum_exprs, active_days_mask)
        .groupBy(*week_key)
        .agg(*sum_exprs, active_days_mask, top_activity().alias("top_activity"))
        .select(
            *week_key,
            "n_events",
            col("n_completed").alias("n_completions"),
            col("seconds").alias("tracked_seconds"),
            zeroifnull(bit_count("active")).cast("long").alias("active_days"),
            "top_activity",
            (col("seconds") - F.max("seconds").over(previous_week)).alias(
                "seconds_change"
            ),
        )
    )


def days_with_late_arrivals(
    completions: DataFrame,
    activity_log: DataFrame,
    user_locations: DataFrame,
    start_date: date | None = None,
) -> DataFrame:
    """Return user-days from `start_date` with a completion or span received after the day ended."""
    received_utc = col("received_utc")

    def filter_late_records(
        records: DataFrame, timestamp_col: str, is_completion: bool
    ) -> DataFrame:
        if start_date is None:
            dated_records = with_local_date(records, user_locations, timestamp_col)
        else:
            dated_records = Days.between(user_locations, start_date, date.max).records(
                records, timestamp_col
            )
        late_records = dated_records.where(
            local_date(received_utc, col("tz")) > col("local_date")
        )
        return late_records.select(
            *USER_DAY, received_utc, lit(is_completion).alias("is_completion")
        )

    completion_records = timed_completions(completions, "received_utc")
    spans = (
        activity_log.where(is_span())
        .groupBy(*SPAN_COLUMNS)
        .agg(F.min(received_utc).alias("received_utc"))
    )
    return (
        filter_late_records(completion_records, "completed_utc", is_completion=True)
        .union(filter_late_records(spans, "ts_utc", is_completion=False))
        .groupBy(*USER_DAY)
        .agg(
            count_if("is_completion").alias("late_completions"),
            count_if(~col("is_completion")).alias("late_spans"),
            F.max(received_utc).alias("last_received_utc"),
        )
    )

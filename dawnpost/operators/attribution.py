"""Attribute task completions to the activity tracked at or shortly before completion time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when, zeroifnull

from dawnpost.functions.instants import instant, seconds, seconds_between
from dawnpost.operators.activity import span_rows
from dawnpost.operators.completions import COMPLETION_KEY
from dawnpost.skew import GroupWindow, transform_ordered_groups

CONTEXT_SECONDS = 3600
LEAD_UP_SECONDS = 1800


def _completion_times(completions: DataFrame) -> DataFrame:
    return completions.select(*COMPLETION_KEY, "completed_utc").dropna()


def completion_context(completions: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Match each completion to the user's latest span started in the preceding hour, if any.

    This as-of join unions completions with the log and takes the latest span at or before each
    one. Ties on start time are broken by longest duration, then by activity name.
    """
    completion_times = _completion_times(completions).withColumnRenamed(
        "completed_utc", "ts_utc"
    )
    timeline = span_rows(activity_log).unionByName(
        completion_times, allowMissingColumns=True
    )
    ts = col("ts_utc")
    is_completion = col("completion_id").isNotNull()

    def match_latest_span(df: DataFrame, window: GroupWindow) -> DataFrame:
        newest_first = instant(datetime.max) - ts
        sort_key = struct(
            newest_first, -col("seconds"), "activity", "ts_utc", "seconds"
        )
        latest_span, span = col("best"), col("span")
        return (
            window.up_to(df, best=(F.min, when(~is_completion, sort_key)))
            .where(is_completion)
            .withColumn(
                "span",
                when(
                    ts - latest_span["ts_utc"] <= seconds(CONTEXT_SECONDS), latest_span
                ),
            )
            .select(
                *COMPLETION_KEY,
                ts.alias("completed_utc"),
                span["activity"].alias("activity"),
                span["ts_utc"].alias("activity_start_utc"),
                (seconds_between(span["ts_utc"], ts) < span["seconds"]).alias(
                    "still_running"
                ),
            )
        )

    # Nulls sort first, so a span precedes a completion with the same timestamp.
    sort_cols = ["ts_utc", "completion_id", "activity", "seconds"]
    return transform_ordered_groups(timeline, ["user_id"], sort_cols, match_latest_span)


def completion_effort(completions: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Count and sum the spans started in the 30 minutes up to each completion.

    Completions without such spans are omitted. To avoid a range join, running totals are sampled
    at the start (`edge` -1) and end (`edge` 1) of each interval and then subtracted.
    """
    edge = col("edge")
    boundaries = (
        _completion_times(completions)
        .withColumn("edge", explode(lit([-1, 1])))
        .withColumn("lead", seconds(when(edge < 0, LEAD_UP_SECONDS).otherwise(0)))
        .select(
            *COMPLETION_KEY,
            "edge",
            (col("completed_utc") - col("lead")).alias("ts_utc"),
        )
    )
    spans = span_rows(activity_log).withColumn("edge", lit(0))

    def compute_interval_totals(df: DataFrame, window: GroupWindow) -> DataFrame:
        # Cast to decimal so that an extreme duration cannot overflow the running total.
        duration = zeroifnull("seconds").cast("decimal(19,0)")
        running_totals = window.up_to(
            df, begun=(F.sum, (edge == 0).cast("long")), spent=(F.sum, duration)
        )
        return (
            running_totals.where(edge != 0)
            .groupBy(*COMPLETION_KEY)
            .agg(
                F.max("ts_utc").alias("completed_utc"),
                F.sum(edge * col("begun")).alias("n_spans"),
                F.sum(edge * col("spent")).try_cast("long").alias("lead_up_seconds"),
            )
            .where(col("n_spans") > 0)
        )

    timeline = spans.unionByName(boundaries, allowMissingColumns=True)
    sort_cols = ["ts_utc", "edge", "completion_id", "activity", "seconds"]
    return transform_ordered_groups(
        timeline, ["user_id"], sort_cols, compute_interval_totals
    )

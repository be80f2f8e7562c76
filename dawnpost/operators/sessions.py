"""Sessionize the activity log and count switches between activities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct, when

from dawnpost import scratch
from dawnpost.functions.columns import sum_or_null
from dawnpost.functions.instants import seconds
from dawnpost.operators.activity import (
    open_end_sentinel,
    span_end,
    span_rows,
    top_activity,
)
from dawnpost.skew import (
    GroupWindow,
    join_aggregated,
    aggregate_by_key,
    transform_ordered_groups,
)

SESSION_GAP_SECONDS = 300

_SPAN_ORDER = ["ts_utc", "activity", "seconds"]
_SESSION_KEY = ["user_id", "start_utc"]


def _to_intervals(spans: DataFrame) -> DataFrame:
    """Convert spans to the schema shared with sessions: `ts_utc`, `end_utc`, `n_spans`, `seconds`."""
    return spans.withColumns({"end_utc": span_end(), "n_spans": lit(1).cast("long")})


def _with_session_start(intervals: DataFrame, window: GroupWindow) -> DataFrame:
    start = col("ts_utc")
    max_prior_end = col("reach")
    is_new_session = max_prior_end.isNull() | (
        start > max_prior_end + seconds(SESSION_GAP_SECONDS)
    )
    with_prior_end = window.before(intervals, reach=(F.max, col("end_utc")))
    return window.up_to(with_prior_end, start_utc=(F.max, when(is_new_session, start)))


def _session_totals() -> list[Column]:
    return [
        F.max("end_utc").alias("end_utc"),
        F.sum("n_spans").alias("n_spans"),
        sum_or_null("seconds").alias("seconds"),
    ]


def nullify_open_ends(sessions: DataFrame) -> DataFrame:
    """Set `end_utc` to null for sessions that end beyond the supported timestamp range."""
    return sessions.withColumn("end_utc", nullif("end_utc", open_end_sentinel()))


def activity_sessions(activity_log: DataFrame) -> DataFrame:
    """Group each user's spans into sessions, each with its top activity by tracked time.

    A span opens a new session if it starts more than five minutes after all earlier ones ended.
    """

    def sessionize(spans: DataFrame, window: GroupWindow) -> DataFrame:
        return (
            _with_session_start(_to_intervals(spans), window)
            .groupBy(*_SESSION_KEY, "activity")
            .agg(*_session_totals())
            .groupBy(*_SESSION_KEY)
            .agg(*_session_totals(), top_activity().alias("top_activity"))
        )

    sessions = transform_ordered_groups(
        span_rows(activity_log), ["user_id"], _SPAN_ORDER, sessionize
    )
    return nullify_open_ends(sessions).withColumnRenamed("seconds", "tracked_seconds")


def extend_sessions(sessions: DataFrame | None, new_spans: DataFrame) -> DataFrame:
    """Merge spans that are not yet counted into `sessions`. A span can bridge several sessions."""
    intervals = _to_intervals(span_rows(new_spans))
    if sessions is not None:
        existing = sessions.withColumnsRenamed(
            {"start_utc": "ts_utc", "tracked_seconds": "seconds"}
        )
        intervals = intervals.unionByName(existing, allowMissingColumns=True)

    def merge_intervals(df: DataFrame, window: GroupWindow) -> DataFrame:
        return (
            _with_session_start(df, window)
            .groupBy(*_SESSION_KEY)
            .agg(*_session_totals())
        )

    merged = transform_ordered_groups(
        intervals, ["user_id"], _SPAN_ORDER, merge_intervals
    )
    return merged.withColumnRenamed("seconds", "tracked_seconds")


def activity_switches(activity_log: DataFrame) -> DataFrame:
    """Count switches and distinct users per pair of consecutive activities within the session gap.

    `share` is the pair's fraction of all switches away from `from_activity`.
    """
    pair_key = ["from_activity", "to_activity"]

    def count_user_switches(spans: DataFrame, window: GroupWindow) -> DataFrame:
        previous = col("last")
        gap_cutoff = previous["end_utc"] + seconds(SESSION_GAP_SECONDS)
        transitions = (
            window.before(
                spans, last=(F.max, struct(*_SPAN_ORDER, span_end().alias("end_utc")))
            )
            .where(
                (previous["activity"] != col("activity"))
                & (col("ts_utc") <= gap_cutoff)
            )
            .withColumns(
                {"from_activity": previous["activity"], "to_activity": col("activity")}
            )
        )
        return aggregate_by_key(
            transitions, ["user_id", *pair_key], window.n_tasks, count=(F.sum, lit(1))
        )

    switches = scratch.checkpoint(
        transform_ordered_groups(
            span_rows(activity_log), ["user_id"], _SPAN_ORDER, count_user_switches
        )
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("n_switches"), count("*").alias("n_users"))
    )
    outgoing_totals = switches.groupBy("from_activity").agg(
        F.sum("n_switches").alias("n_departures")
    )
    return (
        join_aggregated(switches, outgoing_totals, ["from_activity"])
        .withColumn("share", col("n_switches") / col("n_departures"))
        .drop("n_departures")
    )

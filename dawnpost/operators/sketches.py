"""Approximate metrics across all users, computed with fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from dawnpost.functions.instants import iso_weekday, week_start
from dawnpost.operators.activity import span_rows

# 2^14 HyperLogLog registers: a standard error of 0.8%.
_REACH_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the frequency error below 0.1% of the total item count.
_TRACKED_ACTIVITIES = 3000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def activity_reach(activity_log: DataFrame) -> DataFrame:
    """Estimate distinct users per activity, for each UTC week and for the whole log (`all`).

    The log is scanned once; the overall estimate comes from the union of the weekly sketches.
    """
    week = week_start(col("ts_utc").cast("date"))
    return (
        span_rows(activity_log)
        .groupBy("activity", week.alias("week"))
        .agg(hll_sketch_agg("user_id", _REACH_PRECISION).alias("users"))
        .withColumn("period", explode(array(col("week").cast("string"), lit("all"))))
        .groupBy("activity", "period")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"))
    )


def tracked_time_quantiles(daily_totals: DataFrame) -> DataFrame:
    """Estimate quantiles of daily tracked time per time zone and weekday."""
    quantiles = percentile_approx(
        "tracked_seconds", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        daily_totals.groupBy("tz", iso_weekday(col("local_date")).alias("weekday"))
        .agg(count("*").alias("n_days"), quantiles.alias("quantiles"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def top_activities(activity_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the activities that make up at least `min_share` of the spans of a UTC day.

    Estimates are filtered at 75% of that share, so that sketch error cannot cause false
    negatives.
    """
    share_threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("activity"),
        lit(int(2 / min_share)),
        lit(_TRACKED_ACTIVITIES),
    )
    return (
        span_rows(activity_log)
        .distinct()
        .groupBy(col("ts_utc").cast("date").alias("log_date"))
        .agg(count("*").alias("day_spans"), top_k.alias("frequent"))
        .select(
            "log_date",
            "day_spans",
            inline("frequent").alias("activity", "approx_spans"),
        )
        .where(col("approx_spans") >= share_threshold * col("day_spans"))
        .select("log_date", "activity", "day_spans", "approx_spans")
    )

"""Forecast each user's tracked time one day ahead with a linear model over rolling averages."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from dawnpost.models.linear import LinearModel
from dawnpost.operators.days import USER_DAY

FEATURES = [
    "usual",
    "usual_for_day_type",
    "usual_for_weekday",
    "last_week",
    "yesterday",
]

_LOOKBACK_DAYS = 28
_FIRST_WEEK_WEIGHT = 0.01


def examples(daily_totals: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build daily examples through `end_date` for users with tracked time before `start_date`.

    The label is `actual_seconds`, with missing days filled as 0. Features use only preceding days.
    The windows run over one row per user and day, so high-volume users do not cause skew.
    """
    day = col("local_date")
    totals = map_from_entries(collect_list(struct(day, "tracked_seconds")))
    date_spine = explode(sequence("since", lit(end_date)))
    series = (
        daily_totals.groupBy("user_id")
        .agg(F.min(day).alias("since"), totals.alias("totals"))
        .where(col("since") < start_date)
        .withColumn("local_date", date_spine)
        .withColumn("actual_seconds", zeroifnull(try_element_at("totals", day)))
    )

    def trailing_mean(n_days: int, *partition_cols: Column) -> Column:
        window = Window.partitionBy("user_id", *partition_cols).orderBy(unix_date(day))
        return avg("actual_seconds").over(window.rangeBetween(-n_days, -1))

    overall_mean = trailing_mean(_LOOKBACK_DAYS)
    day_type_mean = coalesce(
        trailing_mean(_LOOKBACK_DAYS, weekday(day) >= 5), overall_mean
    )
    weekday_mean = coalesce(trailing_mean(_LOOKBACK_DAYS, weekday(day)), day_type_mean)
    means = (
        overall_mean,
        day_type_mean,
        weekday_mean,
        trailing_mean(7),
        trailing_mean(1),
    )
    return series.select(
        *USER_DAY,
        "actual_seconds",
        datediff(day, "since").alias("days_known"),
        *(
            zeroifnull(mean).alias(name)
            for name, mean in zip(FEATURES, means, strict=True)
        ),
    )


def fit(examples_df: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit a weighted linear regression on the days before `cutoff_date`.

    Falls back to the user's rolling average if there are fewer than two distinct label values.

    Errors grow with a user's volume, so samples are downweighted by it; otherwise one shared
    account could dominate the fit. A user's first week is also downweighted, because those days
    have no history for the same weekday.
    """
    history_weight = when(col("days_known") < 7, _FIRST_WEEK_WEIGHT).otherwise(1)
    weight = history_weight / F.pow(1 + col("usual") / 3600, 2)
    train_df = examples_df.where(col("local_date") < cutoff_date).withColumn(
        "weight", weight
    )
    if train_df.select(count_distinct("actual_seconds")).first()[0] < 2:
        return LinearModel(0.0, {"usual": 1.0})
    regression = LinearRegression(
        labelCol="actual_seconds", weightCol="weight", fitIntercept=False, regParam=1.0
    )
    return LinearModel.fit(regression, train_df, FEATURES)


def predict(model: LinearModel, examples_df: DataFrame, start_date: date) -> DataFrame:
    """Return non-negative `predicted_seconds` for each day on or after `start_date`."""
    predicted = greatest(model.output(), lit(0.0)).alias("predicted_seconds")
    return examples_df.where(col("local_date") >= start_date).select(
        *USER_DAY, "actual_seconds", predicted
    )

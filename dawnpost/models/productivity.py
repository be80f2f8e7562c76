"""Estimate how events, weather and weekends are associated with productivity.

Each outcome is fitted by least squares with user fixed effects. Demeaning by user removes the
per-user intercepts (Frisch-Waugh theorem), so Spark only aggregates cross-products of five columns
regardless of the number of users, leaving four normal equations to solve.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.instants import iso_weekday
from dawnpost.operators.activity import daily_tracked_time
from dawnpost.operators.completions import completion_counts
from dawnpost.operators.days import USER_DAY, with_local_date
from dawnpost.operators.events import distinct_events
from dawnpost.operators.weather import latest_forecasts
from dawnpost.skew import join_aggregated
from dawnpost.sources.tables import Tables

FACTORS = ["temp_high", "precip_probability", "n_events", "weekend"]
OUTCOMES = ["n_completed", "tracked_seconds"]

# Factors are numerically collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12
_EFFECT_SCHEMA = (
    "struct<outcome: string, factor: string, coefficient: double, std_error: double, "
    "n_days: bigint, n_users: bigint>"
)


def build_daily_features(tables: Tables, user_locations: DataFrame) -> DataFrame:
    """Return the factors and outcomes for each user and local date with a valid forecast.

    The latest forecast is valid if it has a finite high and a probability between 0 and 1. Missing
    event counts, completion counts and tracked time default to 0, as do seconds that overflow.
    """
    is_valid = (F.abs("temp_high") < float("inf")) & col("precip_probability").between(
        0, 1
    )
    valid_forecasts = latest_forecasts(tables.forecasts).where(is_valid)
    weather = valid_forecasts.select(
        "location_id", col("forecast_date").alias("local_date"), *FACTORS[:2]
    )

    events = with_local_date(distinct_events(tables), user_locations, "start_utc")
    records = union_by_name(
        events.select(*USER_DAY, lit(1).alias("n_events")),
        completion_counts(tables.completions, user_locations),
        daily_tracked_time(tables.activity_log, user_locations),
    )
    count_cols = ["n_events", *OUTCOMES]
    counts = records.groupBy(*USER_DAY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        join_aggregated(user_locations, weather, ["location_id"])
        .join(counts, USER_DAY, "left")
        .fillna(0, count_cols)
        .withColumn("weekend", (iso_weekday(col("local_date")) >= 6).cast("long"))
        .select(*USER_DAY, *FACTORS, *OUTCOMES)
    )


@dataclass(frozen=True)
class _Fit:
    """An OLS fit. `spreads` holds the variances of `slopes`, assuming unit residual variance."""

    n_days: int = 0
    n_users: int = 0
    slopes: list[float] | None = None
    spreads: list[float] | None = None

    @property
    def freedom(self) -> int:
        return self.n_days - self.n_users - len(FACTORS)

    def solved(self, cross_products: list[float]) -> "_Fit":
        """Solve the normal equations from the flattened [X'X | X'y]; return self if unsolvable."""
        augmented = np.reshape(cross_products, (len(FACTORS), -1))
        xtx, xty = augmented[:, :-1], augmented[:, -1]
        if (
            self.freedom < 1
            or not np.isfinite(augmented).all()
            or not xtx.diagonal().all()
        ):
            return self
        scales = np.outer(*[np.sqrt(xtx.diagonal())] * 2)
        if np.linalg.eigvalsh(xtx / scales)[0] < _COLLINEARITY_TOLERANCE:
            return self
        inverse = np.linalg.inv(xtx / scales) / scales
        slopes = inverse @ xty
        variances = inverse.diagonal()
        return _Fit(self.n_days, self.n_users, slopes.tolist(), variances.tolist())


def estimate_factor_effects(daily_features: DataFrame) -> DataFrame:
    """Estimate the `coefficient` and classical `std_error` for each `outcome` and `factor`.

    Each fit uses the `n_days` of the `n_users` with a positive outcome on at least one day. Both
    estimates are null for an outcome with no residual degrees of freedom or no unique solution.
    """
    demeaned = scratch.stage(_demean_by_user(daily_features))
    cross_products = (
        F.sum(col(a) * col(b)) for a, b in product(FACTORS, [*FACTORS, "value"])
    )
    stats = demeaned.groupBy("outcome").agg(
        count("*"), count_if("first"), array(*cross_products)
    )
    fits = dict.fromkeys(OUTCOMES, _Fit())
    fits |= {
        name: _Fit(*counts).solved(sums) for name, *counts, sums in stats.collect()
    }

    # Use a second pass: deriving the RSS from the sums above loses precision when the fit is close.
    def sum_squared_residuals(outcome: str, slopes: list[float]) -> Column:
        residual = col("value") - sum(
            col(name) * slope for name, slope in zip(FACTORS, slopes)
        )
        return F.sum(when(col("outcome") == outcome, residual * residual)).alias(
            outcome
        )

    rss_df = demeaned.agg(
        *(sum_squared_residuals(name, fit.slopes or []) for name, fit in fits.items())
    )
    rss = rss_df.first()

    def build_effect(outcome: str, index: int) -> Column:
        fit, slope, std_error = fits[outcome], None, None
        if fit.slopes:
            slope = fit.slopes[index]
            std_error = (rss[outcome] / fit.freedom * fit.spreads[index]) ** 0.5
        values = outcome, FACTORS[index], slope, std_error, fit.n_days, fit.n_users
        return struct(*map(lit, values)).cast(_EFFECT_SCHEMA)

    effects = (build_effect(*pair) for pair in product(OUTCOMES, range(len(FACTORS))))
    return daily_features.sparkSession.range(1).select(inline(array(*effects)))


def _demean_by_user(daily_features: DataFrame) -> DataFrame:
    """Subtract per-user means and unpivot to one row per user, day and eligible `outcome`.

    Each window partition has one row per date, regardless of the user's activity volume. `first`
    flags each user's earliest date.
    """
    user_window = Window.partitionBy("user_id")

    def demean(name: str) -> Column:
        # The floating-point mean of a constant column may not equal the constant exactly.
        varies = F.min(name).over(user_window) != F.max(name).over(user_window)
        return when(varies, col(name) - avg(name).over(user_window)).otherwise(0.0)

    outcomes = (
        struct(
            lit(name).alias("outcome"),
            demean(name).alias("value"),
            (F.max(name).over(user_window) > 0).alias("covered"),
        )
        for name in OUTCOMES
    )
    demeaned = daily_features.select(
        *(demean(name).alias(name) for name in FACTORS),
        (col("local_date") == F.min("local_date").over(user_window)).alias("first"),
        array(*outcomes).alias("outcomes"),
    )
    return demeaned.select(*FACTORS, "first", inline("outcomes")).where("covered")

"""Build weather timeline entries and reports, match events to rain, and measure forecast drift.

Values that depend only on the forecast area are computed once per area, then joined to users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    concat,
    count,
    date_format,
    desc,
    inline_outer,
    lit,
    sqrt,
    struct,
    transform,
)

from dawnpost.functions import glyphs
from dawnpost.functions.display import (
    format_time_24h,
    escape,
    text,
    concat_or_null,
    format_integer,
)
from dawnpost.functions.instants import local_date, local_time, seconds
from dawnpost.operators.days import Days
from dawnpost.operators.events import EVENT_KEY
from dawnpost.skew import first_per_key, join_aggregated

AREA_DAY = ["location_id", "forecast_date"]
NO_ALERTS = "No Alerts"


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently fetched forecast for each area and date."""
    return first_per_key(forecasts, AREA_DAY, [desc("fetched_at")])


def _forecasts_near(forecasts: DataFrame, days: Days) -> DataFrame:
    in_date_range = F.col("forecast_date").between(
        days.earliest.date(), days.latest.date()
    )
    return latest_forecasts(forecasts.where(in_date_range))


def _join_user_forecasts(
    forecasts: DataFrame, days: Days, *columns: Column | str
) -> DataFrame:
    """Inner-join each user's day bounds to the selected columns of today's forecast."""
    area_forecasts = _forecasts_near(forecasts, days).select(*AREA_DAY, *columns)
    users = days.bounds.withColumn("forecast_date", F.col("local_date"))
    return join_aggregated(days.for_join(users), area_forecasts, AREA_DAY)


def forecast_glyphs(forecasts: DataFrame) -> DataFrame:
    """Return the weather condition and moon phase glyphs for each area and date."""
    phase = F.col("moon_phase")
    return latest_forecasts(forecasts).select(
        *AREA_DAY,
        glyphs.condition_glyph(F.col("icon")).alias("glyph"),
        glyphs.moon_bucket(phase).alias("moon_bucket"),
        glyphs.moon_glyph(phase).alias("moon"),
    )


def weather_events(forecasts: DataFrame, days: Days) -> DataFrame:
    """Return today's sunrise, sunset, low, high and precipitation peak with each user's day bounds.

    Each entry has a `kind`, `start_utc` and `summary`. Entries missing required values are dropped.
    """

    def build_entry(
        kind: str, timestamp_col: str, *summary_parts: Column | str
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            F.col(timestamp_col).alias("start_utc"),
            concat_or_null(*summary_parts).alias("summary"),
        )

    low = format_integer(F.col("temp_low"))
    high = format_integer(F.col("temp_high"))
    precip_pct = format_integer(F.col("precip_probability") * 100)
    entries = array(
        build_entry("sunrise", "sunrise_utc", glyphs.SUNRISE),
        build_entry("sunset", "sunset_utc", glyphs.SUNSET),
        build_entry("low", "temp_low_utc", f"{glyphs.LOW} of ", low, "°F."),
        build_entry("high", "temp_high_utc", f"{glyphs.HIGH} of ", high, "°F."),
        build_entry(
            "precip",
            "precip_utc",
            precip_pct,
            "% chance of ",
            F.col("precip_type"),
            ".",
        ),
    )
    return (
        _join_user_forecasts(forecasts, days, entries.alias("entries"))
        .select(*days.bounds.columns, inline_outer("entries"))
        .dropna(subset=["start_utc", "summary"])
    )


def _alerts() -> Column:
    """Return the non-null alerts. A null array becomes `[NO_ALERTS]`; an empty one stays empty."""
    return coalesce(array_compact("alerts"), array(lit(NO_ALERTS)))


def weather_report_html(forecasts: DataFrame, days: Days) -> DataFrame:
    """Render `weather` HTML list items and today's `glyph` and `moon` for users with a forecast."""
    glyph = glyphs.condition_glyph(F.col("icon"))
    weekday = date_format("forecast_date", "EEEE")
    outlook = array(
        text("Next 7 days: ", F.col("week_summary")),
        text("Today(", weekday, "), ", F.col("summary"), " ", glyph),
    )
    items = transform(
        concat(outlook, _alerts()), lambda item: text("<li>", escape(item), "\n</li>")
    )
    columns = {
        "weather": text(items),
        "glyph": glyph,
        "moon": glyphs.moon_glyph(F.col("moon_phase")),
    }
    reports = _join_user_forecasts(
        forecasts, days, *(col.alias(name) for name, col in columns.items())
    )
    return reports.select("user_id", *columns)


def weather_report_text(forecasts: DataFrame, days: Days) -> DataFrame:
    """Render a text `report` (weekly outlook, high/low, alerts) for each user with a forecast."""

    def format_temperature(col_name: str) -> Column:
        local_ts = local_time(F.col(f"{col_name}_utc"), F.col("tz"))
        return text(format_integer(F.col(col_name)), " at ", format_time_24h(local_ts))

    outlook = text("Today(", date_format("local_date", "EEE"), "), ", F.col("summary"))
    today = text(
        outlook,
        " High of ",
        format_temperature("temp_high"),
        ", low of ",
        format_temperature("temp_low"),
        ".",
    )
    lines = concat(array(F.col("week_summary"), today), _alerts())
    report = text(transform(lines, lambda line: text(line, "\n")))
    detail_cols = [column for column in forecasts.columns if column not in AREA_DAY]
    return _join_user_forecasts(forecasts, days, *detail_cols).select(
        "user_id", report.alias("report")
    )


def rainy_events(
    events: DataFrame,
    user_locations: DataFrame,
    forecasts: DataFrame,
    min_probability: float = 0.5,
    within_seconds: int = 2 * 3600,
) -> DataFrame:
    """Return events that start near the peak of likely precipitation on the same local date."""
    precip_cols = ["precip_type", "precip_probability", "precip_utc"]
    precip_forecasts = latest_forecasts(forecasts).where(
        F.col("precip_probability").between(min_probability, 1)
        & F.col("precip_type").isNotNull()
    )
    located_events = events.join(
        user_locations.select("user_id", "location_id", "tz"), "user_id"
    ).withColumn("forecast_date", local_date(F.col("start_utc"), F.col("tz")))
    return (
        join_aggregated(
            located_events, precip_forecasts.select(*AREA_DAY, *precip_cols), AREA_DAY
        )
        .where(
            F.abs(F.col("precip_utc") - F.col("start_utc")) <= seconds(within_seconds)
        )
        .select(*EVENT_KEY, "start_utc", "summary", *precip_cols)
    )


def forecast_drift(predicted_days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute error metrics for predicted vs. latest stored highs, by time zone and lead time.

    `predicted_days` holds the daily rows of raw responses, from `feeds.explode_forecast_days`.
    """

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    predicted = F.col("predicted")
    stored = F.col("temp_high")
    predicted_highs = predicted_days.select(
        "snapshot_id",
        "lead_days",
        "tz",
        *AREA_DAY,
        F.col("day.temperatureHigh").alias("predicted"),
    )
    stored_highs = (
        latest_forecasts(forecasts).where(is_finite(stored)).select(*AREA_DAY, stored)
    )
    error = F.abs(predicted - stored)
    return (
        join_aggregated(
            predicted_highs.where(is_finite(predicted)).distinct(),
            stored_highs,
            AREA_DAY,
        )
        .groupBy("tz", F.col("lead_days").cast("long").alias("lead_days"))
        .agg(
            count("*").alias("n_pairs"),
            avg(error).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
            F.max(error).alias("max_abs_error"),
        )
    )

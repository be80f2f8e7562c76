"""Forecasts per location and per user."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dawnpost.operators import weather
from dawnpost.operators.days import located_users, today
from dawnpost.operators.events import timed_events
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources import feeds
from dawnpost.sources.tables import Tables


def forecast_glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather condition and moon phase glyphs for each location and date."""
    return weather.forecast_glyphs(Tables(spark, data_dir).forecasts)


def weather_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's sunrise, sunset, low, high and precipitation as timeline entries per user."""
    tables = Tables(spark, data_dir)
    entries_df = weather.weather_events(tables.forecasts, today(tables, as_of))
    return entries_df.select("user_id", "kind", "start_utc", "summary")


def weather_report_html(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Render each user's weekly summary, daily summary and alerts as an HTML agenda list."""
    tables = Tables(spark, data_dir)
    reports_df = weather.weather_report_html(tables.forecasts, today(tables, as_of))
    return reports_df.select("user_id", col("weather").alias("html"))


def weather_report_text(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Render a plain-text weather report per user, with today's high and low in local time."""
    tables = Tables(spark, data_dir)
    return weather.weather_report_text(tables.forecasts, today(tables, as_of))


def rainy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that start within two hours of the peak of likely rain or snow."""
    tables = Tables(spark, data_dir)
    return weather.rainy_events(
        timed_events(tables), located_users(tables), tables.forecasts
    )


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predicted highs deviate from the same-day forecast, by zone and lead time."""
    tables = Tables(spark, data_dir)
    predictions_df = feeds.explode_forecast_days(
        feeds.parse_forecasts(tables.feed_snapshots)
    )
    return weather.forecast_drift(predictions_df, tables.forecasts)

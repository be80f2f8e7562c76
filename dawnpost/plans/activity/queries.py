"""Analyze tracked time by day, hour and session, against tasks and events, and across users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.jobs import planning
from dawnpost.operators import activity, attribution, history, sessions, sketches, slots
from dawnpost.operators.days import located_users, today
from dawnpost.operators.events import distinct_events, timed_events
from dawnpost.plans.defaults import AS_OF
from dawnpost.scratch import new_folder
from dawnpost.sources.feeds import scan_activity_report
from dawnpost.sources.tables import Tables


def _load_daily_tracked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return activity.daily_tracked_time(tables.activity_log, located_users(tables))


def _load_activity_log_near(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return today(tables, as_of).near(tables.activity_log, "ts_utc")


def activity_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum today's seconds per user and activity, with no minimum duration."""
    tables = Tables(spark, data_dir)
    return activity.activity_totals(tables.activity_log, today(tables, as_of))


def rank_activities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all of today's activities per user, using the time-tracking service's report order."""
    totals = activity_totals(spark, data_dir, as_of)
    return activity.rank_activities(
        totals, _load_activity_log_near(spark, data_dir, as_of)
    )


def activity_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's ranked activities for today in minutes, as shown in the journal."""
    minute_totals = activity.activity_minutes(activity_totals(spark, data_dir, as_of))
    ranked = activity.rank_activities(
        minute_totals, _load_activity_log_near(spark, data_dir, as_of)
    )
    return ranked.select("user_id", "pos", "activity", "seconds", "minutes")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tracked seconds per user, activity and local hour."""
    tables = Tables(spark, data_dir)
    return activity.hourly_activity(tables.activity_log, located_users(tables))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity, splitting on gaps longer than five minutes."""
    return sessions.activity_sessions(Tables(spark, data_dir).activity_log)


def activity_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between activities."""
    return sessions.activity_switches(Tables(spark, data_dir).activity_log)


def activity_during_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's screen activity in the hour after their events started."""
    tables = Tables(spark, data_dir)
    return slots.activity_during_events(timed_events(tables), tables.activity_log)


def completion_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each task completion to the user's most recently started activity."""
    tables = Tables(spark, data_dir)
    return attribution.completion_context(tables.completions, tables.activity_log)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily tracked time with the user's previous two weeks and flag outliers."""
    return activity.unusual_days(_load_daily_tracked_time(spark, data_dir))


def weekly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, completions and tracked time per user and week."""
    tables = Tables(spark, data_dir)
    return history.weekly_review(
        distinct_events(tables),
        tables.completions,
        tables.activity_log,
        located_users(tables),
    )


def productivity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature, rain, events and weekends with user completions and tracked time."""
    return planning.productivity_factors(spark, data_dir, new_folder(spark, "days"))


def reconcile_activity_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the time-tracking service's daily reports and the raw log."""
    tables = Tables(spark, data_dir)
    reports = scan_activity_report(tables.feed_snapshots)
    return activity.reconcile_reports(
        reports, tables.activity_log, located_users(tables)
    )


def approx_activity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each activity, per week and overall."""
    return sketches.activity_reach(Tables(spark, data_dir).activity_log)


def approx_tracked_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily tracked time by time zone and weekday."""
    return sketches.tracked_time_quantiles(_load_daily_tracked_time(spark, data_dir))


def approx_top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most frequently opened activities across users, with approximate counts."""
    return sketches.top_activities(Tables(spark, data_dir).activity_log)

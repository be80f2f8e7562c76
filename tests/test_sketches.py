"""Test that sketch estimates stay within their error bounds, even beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime

from pyspark.sql.functions import col, lit, when

from dawnpost.functions.instants import instant
from dawnpost.operators import sketches
from dawnpost.plans.activity import queries
from dawnpost.plans.definitions import build_definition_sql
from tests.support import connect_duckdb


def test_approx_reach_is_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT activity, period, count(DISTINCT user_id)
        FROM ({build_definition_sql("spans")}),
             unnest([strftime(date_trunc('week', ts_utc), '%Y-%m-%d'), 'all']) AS periods(period)
        GROUP BY ALL
    """)
    reach = queries.approx_activity_reach(spark, data_dir).collect()
    estimates = {(activity, period): n_users for activity, period, n_users in reach}
    for activity, period, n_users in exact.fetchall():
        assert abs(estimates.pop((activity, period)) - n_users) <= 0.03 * n_users
    assert not estimates


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT tz, isodow(local_date), list(tracked_seconds ORDER BY tracked_seconds)
        FROM ({build_definition_sql("daily_tracked_time")})
        GROUP BY ALL
    """)
    totals_by_group = {
        (zone, weekday): totals for zone, weekday, totals in exact.fetchall()
    }
    for row in queries.approx_tracked_time_quantiles(spark, data_dir).collect():
        totals = totals_by_group.pop((row.tz, row.weekday))
        assert row.n_days == len(totals)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in totals
            assert bisect_right(totals, row[name]) >= (quantile - 0.005) * len(totals)
            assert bisect_left(totals, row[name]) <= (quantile + 0.005) * len(totals)
    assert not totals_by_group


def test_approx_top_activities_are_within_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT ts_utc::DATE AS day, activity, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM ({build_definition_sql("spans")})
        GROUP BY day, activity
    """)
    estimates = {
        row[:2]: row for row in queries.approx_top_activities(spark, data_dir).collect()
    }
    for day, activity, spans, day_spans in exact.fetchall():
        if row := estimates.pop((day, activity), None):
            assert row.day_spans == day_spans and spans >= 0.005 * day_spans
            assert abs(row.approx_spans - spans) <= 0.005 * day_spans
        else:
            assert spans < 0.01 * day_spans
    assert not estimates


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    user_id = col("id")
    activity = (
        when(user_id % 2 == 1, "half")
        .when(user_id % 100 == 0, "one in a hundred")
        .when(user_id % 250 == 2, "too rare")
        .otherwise(user_id.cast("string"))
    )
    log_df = spark.range(400_000).select(
        user_id.alias("user_id"),
        instant(datetime(2024, 3, 10)).alias("ts_utc"),
        activity.alias("activity"),
        lit(1).alias("seconds"),
    )
    top_activities = {
        row.activity: row for row in sketches.top_activities(log_df).collect()
    }
    assert top_activities.keys() == {"half", "one in a hundred"}
    assert top_activities["half"].log_date == date(2024, 3, 10)
    assert abs(top_activities["one in a hundred"].approx_spans - 4000) <= 1000
    for row in sketches.activity_reach(log_df.where("activity = 'half'")).collect():
        assert abs(row.approx_users - 200_000) <= 6000

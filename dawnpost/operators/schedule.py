"""Detect scheduling conflicts and weekly routines in each user's events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    least,
    lit,
    when,
)

from dawnpost import scratch
from dawnpost.functions.display import format_time_24h
from dawnpost.functions.instants import iso_weekday, local_time, seconds
from dawnpost.operators.days import with_local_date
from dawnpost.operators.events import EVENT_KEY
from dawnpost.skew import GroupWindow, aggregate_by_key, transform_ordered_groups


def calendar_clashes(events: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Return events that start less than `within_seconds` from another event of the same user.

    To avoid a self-join, a running count of starts is evaluated at both bounds of each event's
    time window (`edge` -1 and 1). The nearest start is either the previous or the next one.
    """
    edge, boundary_ts = col("edge"), col("moment")
    is_start = edge == 0
    boundaries = (
        scratch.checkpoint(events.select(*EVENT_KEY, "start_utc", "summary"))
        .withColumn("edge", explode(lit([-1, 0, 1])))
        .select(
            *EVENT_KEY,
            edge,
            (col("start_utc") + seconds(edge * within_seconds)).alias("moment"),
            when(is_start, col("summary")).alias("summary"),
        )
    )

    def count_clashes(df: DataFrame, window: GroupWindow) -> DataFrame:
        start = when(is_start, boundary_ts)
        df = window.before(
            df, passed=(F.sum, is_start.cast("long")), previous=(F.max, start)
        )
        df = window.after(df, following=(F.min, start))
        nearest_gap = least(start - col("previous"), col("following") - start)
        return aggregate_by_key(
            df,
            EVENT_KEY,
            window.n_tasks,
            start_utc=(F.max, start),
            summary=(F.max, col("summary")),
            n_clashes=(F.sum, edge * col("passed")),
            nearest_seconds=(F.min, nearest_gap.cast("long")),
        ).withColumn("n_clashes", col("n_clashes") - 1)

    # On timestamp ties, sort upper bounds, then starts, then lower bounds, so bounds are exclusive.
    order = [boundary_ts, -edge, "calendar_id", "event_id"]
    return transform_ordered_groups(
        boundaries, ["user_id"], order, count_clashes
    ).where(col("n_clashes") > 0)


def recurring_routines(
    events: DataFrame, user_timezones: DataFrame, min_dates: int = 3
) -> DataFrame:
    """Find event titles that recur at the same local weekday and time, and count skipped weeks."""
    titled_events = with_local_date(
        events.where(col("summary").isNotNull()), user_timezones, "start_utc"
    )
    n_weeks = (datediff("last_date", "first_date") / 7).cast("long") + 1
    return (
        titled_events.groupBy(
            "user_id",
            "summary",
            iso_weekday(col("local_date")).alias("weekday"),
            format_time_24h(local_time(col("start_utc"), col("tz"))).alias(
                "local_time"
            ),
        )
        .agg(
            count_distinct("local_date").alias("n_dates"),
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
        )
        .where(col("n_dates") >= min_dates)
        .withColumn("n_skipped", n_weeks - col("n_dates"))
    )

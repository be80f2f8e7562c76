"""Find the requests that agendas depend on whose responses are missing, failed or stale.

A request is identified by its feed and that feed's key values; the other key columns are null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dawnpost.functions.columns import with_columns_evaluated_once, union_by_name
from dawnpost.functions.instants import instant
from dawnpost.sources.schemas import FEEDS
from dawnpost.sources.snapshots import RECENCY_COLUMNS, get_rejection_reason

_REQUEST_KEYS = ["user_id", "location_id", "calendar_id"]
_USER_FEEDS = ["calendars", "projects", "labels", "tasks"]
_AGENDA_FEEDS = ["forecast", "events", *_USER_FEEDS]


def agenda_requests(
    user_locations: DataFrame, selected_calendars: DataFrame
) -> DataFrame:
    """Return the requests needed for the users in `user_locations` and their selected calendars.

    `n_users` counts the users who need a request. Only area forecasts are shared between users.
    """
    areas = user_locations.groupBy("location_id").agg(count("*").alias("n_users"))
    user_feeds = user_locations.select(
        "user_id", explode(lit(_USER_FEEDS)).alias("feed")
    )
    calendars = selected_calendars.join(user_locations, "user_id", "left_semi").select(
        "user_id", "calendar_id"
    )
    user_requests = union_by_name(
        user_feeds, calendars.withColumn("feed", lit("events"))
    )
    return union_by_name(
        areas.withColumn("feed", lit("forecast")),
        user_requests.withColumn("n_users", lit(1).cast("long")),
    )


def requests_to_refetch(
    requests: DataFrame, snapshots: DataFrame, stale_at: datetime
) -> DataFrame:
    """Return the requests to refetch, with the `reason` and the time of their last usable response.

    The reason is never_fetched, never_usable, last_fetch_failed or, if the last fetch was at or
    before `stale_at`, stale.
    """
    reason = (
        when(isnull("last"), "never_fetched")
        .when(isnull("good_fetched_at"), "never_usable")
        .when(~col("last.usable"), "last_fetch_failed")
        .when(col("last.fetched_at") <= instant(stale_at), "stale")
    )
    # Wrap the join keys in a struct to make the join null-safe.
    keyed_requests = requests.select(
        struct("feed", *_REQUEST_KEYS).alias("request"), "n_users"
    )
    return (
        keyed_requests.join(_fetch_states(snapshots), "request", "left")
        .select("request.*", reason.alias("reason"), "good_fetched_at", "n_users")
        .where(isnotnull("reason"))
    )


def _fetch_states(snapshots: DataFrame) -> DataFrame:
    def nullify_unused_key(key: str) -> Column:
        feeds_with_key = [name for name in _AGENDA_FEEDS if key in FEEDS[name].keys]
        return when(col("feed").isin(feeds_with_key), col(key)).alias(key)

    agenda_snapshots = snapshots.where(col("feed").isin(_AGENDA_FEEDS))
    flagged_snapshots = with_columns_evaluated_once(
        agenda_snapshots, usable=get_rejection_reason(_AGENDA_FEEDS).isNull()
    )
    return flagged_snapshots.groupBy(
        struct("feed", *map(nullify_unused_key, _REQUEST_KEYS)).alias("request")
    ).agg(
        F.max(struct(*RECENCY_COLUMNS, "usable")).alias("last"),
        F.max(when(col("usable"), col("fetched_at"))).alias("good_fetched_at"),
    )

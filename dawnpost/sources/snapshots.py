"""Validation and selection of raw API responses.

A snapshot is the result of one fetch. A source is the resource that was fetched: one location's
forecast, one user's task list, one page of one calendar, and so on.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, when

from dawnpost.functions.payloads import first_character, is_json
from dawnpost.skew import first_per_key
from dawnpost.sources.schemas import FEEDS

SOURCE_KEY_COLUMNS = ["feed", "user_id", "location_id", "calendar_id", "report_date"]

# Sort key for snapshots, oldest to newest. IDs reflect arrival order, so they only break ties.
RECENCY_COLUMNS = ["fetched_at", "snapshot_id"]


def get_rejection_reason(feed_names: list[str] | None = None) -> Column:
    """Return the first validation check a snapshot fails for `feed_names`, or null if usable."""
    feed, payload = col("feed"), col("payload")
    feed_specs = {name: FEEDS[name] for name in feed_names or FEEDS}
    missing_key_conditions = [
        feed.isin(feeds_with_key) & col(key).isNull()
        for key in SOURCE_KEY_COLUMNS
        if (
            feeds_with_key := [
                name for name, spec in feed_specs.items() if key in spec.keys
            ]
        )
    ]
    expects_array = feed.isin(
        [name for name, spec in feed_specs.items() if spec.sends_list]
    )
    return (
        when(~col("ok"), "fetch_failed")
        .when(~feed.isin(*feed_specs), "unknown_feed")
        .when(reduce(or_, missing_key_conditions), "missing_key")
        .when(payload.isNull(), "no_payload")
        .when(~is_json(payload), "malformed_json")
        .when(
            first_character(payload) != when(expects_array, "[").otherwise("{"),
            "wrong_shape",
        )
    )


def normalize_source_keys() -> list[Column]:
    """Return a snapshot's key columns, nulling out those that are not part of its feed's key."""
    feeds_by_key = {
        key: [name for name, spec in FEEDS.items() if key in spec.keys]
        for key in SOURCE_KEY_COLUMNS
    }
    return [
        when(col("feed").isin(feeds_by_key[key]), col(key)).alias(key)
        for key in SOURCE_KEY_COLUMNS[1:]
    ]


def are_resolved_snapshots(snapshots: DataFrame) -> bool:
    """Return whether snapshots are already validated and selected, as indicated by `usable_as`."""
    return "usable_as" in snapshots.columns


def usable(snapshots: DataFrame, feed: str) -> DataFrame:
    """Return the usable snapshots of one feed, without deduplicating them."""
    if are_resolved_snapshots(snapshots):
        return snapshots.where(col("usable_as") == feed)
    return snapshots.where(
        (col("feed") == feed) & col("ok") & get_rejection_reason([feed]).isNull()
    )


def get_users_with_usable_snapshots(snapshots: DataFrame, feed: str) -> DataFrame:
    """Return the users with a usable snapshot of `feed`, even an empty one.

    As in `join_aggregated`, the output partitioning is discarded so that a skewed join can be split.
    """
    users_df = usable(snapshots, feed).select("user_id")
    return (
        users_df
        if are_resolved_snapshots(snapshots)
        else users_df.distinct().hint("rebalance")
    )


def newest(snapshots: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest snapshot for each key."""
    return first_per_key(snapshots, key, [desc(column) for column in RECENCY_COLUMNS])


def get_latest_usable_snapshots(snapshots: DataFrame, feed: str) -> DataFrame:
    """Return the latest usable snapshot for each source of `feed`."""
    usable_df = usable(snapshots, feed)
    return (
        usable_df
        if are_resolved_snapshots(snapshots)
        else newest(usable_df, list(FEEDS[feed].keys))
    )


def aggregate_source_states(snapshots: DataFrame, is_usable: Column) -> DataFrame:
    """Return each source's latest recency key (`last`) and latest usable snapshot or null (`good`)."""
    return snapshots.groupBy(*SOURCE_KEY_COLUMNS).agg(
        F.max(struct(*RECENCY_COLUMNS)).alias("last"),
        F.max(when(is_usable, struct(*RECENCY_COLUMNS, "tz", "payload"))).alias("good"),
    )


def latest_good_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return each source's latest usable snapshot, with its latest fetch's recency key as `last`.

    `is_fallback` is true when the two differ because a later fetch was unusable.
    """
    flagged_df = snapshots.withColumn("usable", get_rejection_reason().isNull())
    return (
        aggregate_source_states(flagged_df, col("usable"))
        .where(col("good").isNotNull())
        .select(
            *SOURCE_KEY_COLUMNS,
            "good.*",
            "last",
            lit(True).alias("ok"),
            (col("good.snapshot_id") != col("last.snapshot_id")).alias("is_fallback"),
        )
    )


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Count failed fetches and sources without a usable snapshot, per feed and UTC day.

    Such a source is counted in `n_stale_sources` if it can fall back to a snapshot from an earlier
    day, and in `n_blind_sources` otherwise.
    """
    fetches_df = snapshots.select(
        *SOURCE_KEY_COLUMNS,
        "snapshot_id",
        "ok",
        col("fetched_at").cast("date").alias("fetch_date"),
        get_rejection_reason().isNull().alias("usable"),
    ).distinct()
    daily_counts_df = fetches_df.groupBy(*SOURCE_KEY_COLUMNS, "fetch_date").agg(
        count("*").alias("fetched"),
        count_if(~col("ok")).alias("failed"),
        count_if("usable").alias("good"),
    )
    cumulative_window = Window.partitionBy(*SOURCE_KEY_COLUMNS).orderBy("fetch_date")
    return (
        daily_counts_df.withColumn("covered", F.sum("good").over(cumulative_window) > 0)
        .groupBy("feed", "fetch_date")
        .agg(
            F.sum("fetched").alias("n_snapshots"),
            F.sum("failed").alias("n_failed"),
            F.sum(col("fetched") - col("failed") - col("good")).alias("n_broken"),
            (F.sum("good") / F.sum("fetched")).alias("usable_share"),
            count("*").alias("n_sources"),
            count_if((col("good") == 0) & col("covered")).alias("n_stale_sources"),
            count_if(~col("covered")).alias("n_blind_sources"),
        )
    )

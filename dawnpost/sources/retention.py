"""Retention rules that identify the raw responses still required by the scans.

Every rule selects the latest or earliest snapshot in a group. A response that is not needed now
will therefore never be needed again, so incremental and full compaction give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from dawnpost.functions.columns import with_columns_evaluated_once, union_by_name
from dawnpost.sources import feeds
from dawnpost.sources.snapshots import (
    RECENCY_COLUMNS,
    SOURCE_KEY_COLUMNS,
    get_rejection_reason,
    usable,
)

# Reasons to retain a snapshot, in order of precedence.
RETENTION_REASONS = ["latest", "last_failure", "forecast_day", "completion_page"]


def needed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the `snapshot_id` of every snapshot to retain, with the reason as `outcome`.

    - latest: the latest usable snapshot of its source.
    - last_failure: the source's most recent snapshot, if unusable. Marks `latest` as a fallback.
    - forecast_day: the snapshot that supplies a location's forecast for a given date.
    - completion_page: the latest page containing a completion, which supplies its values, or the
      earliest, which supplies the time it was received.

    Only key and recency columns are shuffled, never payloads.
    """
    recency = struct(*RECENCY_COLUMNS)

    def select_with_reason_rank(
        df: DataFrame, snapshot_id: Column, reason: str
    ) -> DataFrame:
        rank = lit(RETENTION_REASONS.index(reason))
        return df.select(snapshot_id.alias("snapshot_id"), rank.alias("rank"))

    forecast_days_df = feeds.explode_forecast_days(
        feeds.parse_forecasts(snapshots), current_only=True
    )
    latest_forecasts_df = forecast_days_df.groupBy("location_id", "forecast_date").agg(
        F.max(recency).alias("newest")
    )
    completions_df = feeds.extract_records(
        usable(snapshots, "completions"), "completions"
    )
    recency_bounds = array(F.min(recency), F.max(recency))
    completion_bounds_df = completions_df.groupBy("user_id", "record_id").agg(
        recency_bounds.alias("ends")
    )
    reasons_df = union_by_name(
        _get_latest_source_snapshots(snapshots),
        select_with_reason_rank(
            latest_forecasts_df, col("newest.snapshot_id"), "forecast_day"
        ),
        select_with_reason_rank(
            completion_bounds_df, explode("ends.snapshot_id"), "completion_page"
        ),
    )
    return reasons_df.groupBy("snapshot_id").agg(
        get(lit(RETENTION_REASONS), F.min("rank")).alias("outcome")
    )


def _get_latest_source_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each source's latest usable snapshot (`rank` 0) and latest overall (`rank` 1)."""
    recency = struct(*RECENCY_COLUMNS)
    flagged_df = with_columns_evaluated_once(
        snapshots, usable=get_rejection_reason().isNull()
    )
    latest_snapshots = array(F.max(when(col("usable"), recency)), F.max(recency))
    per_source_df = flagged_df.groupBy(*SOURCE_KEY_COLUMNS).agg(
        latest_snapshots.alias("ends")
    )
    return per_source_df.select(
        posexplode("ends.snapshot_id").alias("rank", "snapshot_id")
    ).dropna()

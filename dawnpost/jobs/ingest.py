"""Raw response ingestion: quarantine, caching, compaction, refetching, typed loads and auditing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.payloads import TIMESTAMP_FORMAT_OPTIONS
from dawnpost.operators.audit import find_invalid_records
from dawnpost.operators.days import located_users
from dawnpost.operators.events import select_calendars
from dawnpost.operators.refetch import agenda_requests, requests_to_refetch
from dawnpost.sources import feeds
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.retention import needed_snapshots
from dawnpost.sources.schemas import TABLE_SCHEMAS
from dawnpost.sources.snapshots import (
    SOURCE_KEY_COLUMNS,
    latest_good_snapshot,
    get_rejection_reason,
)
from dawnpost.sources.tables import Tables

FEED_SCANNERS = {
    "forecast": feeds.scan_forecasts,
    "calendars": feeds.scan_calendars,
    "events": feeds.scan_calendar_events,
    "projects": feeds.scan_projects,
    "labels": feeds.scan_task_labels,
    "tasks": feeds.scan_tasks,
    "completions": feeds.scan_completions,
    "activity": feeds.scan_activity_report,
}
_PARTITION_COLUMNS = {"forecast": ["forecast_date"], "activity": ["report_date"]}
# The JSON reader rejects strings longer than 20 million characters.
_PAYLOAD_CHUNK_CHARS = 1_000_000


def write_to_landing(snapshots_df: DataFrame, landing_folder: str) -> None:
    """Append snapshots to a landing folder as JSON Lines, the format that fetchers deliver.

    Each payload is chunked into a `payload_pieces` array to support payloads of any length.
    """
    end = greatest(length("payload"), lit(1))
    starts = sequence(lit(1), end, lit(_PAYLOAD_CHUNK_CHARS))
    chunks = transform(
        starts, lambda start: substring("payload", start, _PAYLOAD_CHUNK_CHARS)
    )
    chunked_df = snapshots_df.withColumn(
        "payload_pieces", when(isnotnull("payload"), chunks)
    )
    chunked_df.drop("payload").write.mode("append").options(
        **TIMESTAMP_FORMAT_OPTIONS
    ).json(landing_folder)


def quarantine(
    spark: SparkSession, landing_folder: str, intake_folder: str
) -> DataFrame:
    """Route landed snapshots to the `accepted` and `quarantined` tables, and return the latter.

    Previously ingested snapshots are skipped. Corrupt lines that cannot be read as a snapshot are
    stored as is in `damaged_lines`. A line's `payload` may be whole or chunked.
    """
    schema = f"{TABLE_SCHEMAS['feed_snapshots']}, payload_pieces array<string>, damaged string"
    landed_df = (
        spark.read.json(landing_folder, schema, columnNameOfCorruptRecord="damaged")
        .withColumn("payload", coalesce("payload", array_join("payload_pieces", "")))
        .drop("payload_pieces")
    )
    null_flags = array(
        *(isnull(name) for name in ("snapshot_id", "feed", "fetched_at", "ok"))
    )
    is_corrupt = isnotnull("damaged") | array_contains(null_flags, True)
    line = coalesce(
        "damaged", to_json(struct(*landed_df.columns), TIMESTAMP_FORMAT_OPTIONS)
    ).alias("line")

    accepted_table = OutputTable(
        spark, f"{intake_folder}/accepted", ["feed", "fetch_date"]
    )
    quarantine_table = OutputTable(
        spark, f"{intake_folder}/quarantined", ["fetch_date"]
    )
    corrupt_table = OutputTable(spark, f"{intake_folder}/damaged_lines")
    with scratch.scope(spark):
        classified_df = scratch.stage(
            landed_df.withColumn("reason", get_rejection_reason())
        )
        snapshots_df = classified_df.where(~is_corrupt).drop("damaged")
        snapshots_df = snapshots_df.withColumn(
            "fetch_date", col("fetched_at").cast("date")
        )
        accepted_table.append_new(
            snapshots_df.where(isnull("reason")).drop("reason"), ["snapshot_id"]
        )
        quarantine_table.append_new(
            snapshots_df.where(isnotnull("reason")), ["snapshot_id"]
        )
        corrupt_table.append_new(classified_df.where(is_corrupt).select(line), ["line"])
    return quarantine_table.read()


def update_cache(
    spark: SparkSession, input_folder: str, cache_folder: str
) -> DataFrame:
    """Cache the latest valid response per source so that it outlives the raw snapshots.

    The time of the latest fetch is stored with it, so a fallback stays flagged across runs.
    """
    snapshots_df = Tables(spark, input_folder).feed_snapshots
    cache = OutputTable(spark, cache_folder)
    if cache.exists():
        cached_df = cache.read()
        failed_df = cached_df.where("is_fallback").select(
            *SOURCE_KEY_COLUMNS, "last.*", lit(False).alias("ok")
        )
        snapshots_df = union_by_name(
            snapshots_df, cached_df.select(*snapshots_df.columns), failed_df
        )
    cache.replace(latest_good_snapshot(snapshots_df))
    return cache.read()


def compact_snapshots(
    spark: SparkSession, input_folder: str, store_folder: str
) -> DataFrame:
    """Archive snapshots that no scan still needs, and return all snapshots with their `outcome`.

    Delivered snapshots and those retained by earlier runs are split between the store's
    `feed_snapshots` and `snapshot_archive` tables. Daily jobs produce the same digests from the
    compacted table as from the full history. If the store is also the input folder, they read the
    compacted table from then on and see new deliveries after the next compaction.
    """
    delivered_df = Tables(spark, input_folder).delivered("feed_snapshots")
    retained_table = OutputTable(spark, f"{store_folder}/feed_snapshots")
    archive = OutputTable(spark, f"{store_folder}/snapshot_archive", ["fetch_date"])
    with scratch.scope(spark):
        snapshots_df = _get_unarchived_snapshots(delivered_df, retained_table, archive)
        required_df = scratch.stage(needed_snapshots(snapshots_df))
        deduplicated_df = snapshots_df.dropDuplicates(["snapshot_id"])
        classified_df = scratch.stage(
            deduplicated_df.join(required_df, "snapshot_id", "left")
        )
        obsolete_df = classified_df.where(isnull("outcome")).drop("outcome")
        # Write the archive first so that a failure between the two writes cannot lose snapshots.
        archive.append(
            obsolete_df.withColumn("fetch_date", col("fetched_at").cast("date"))
        )
        retained_table.replace(classified_df.where(isnotnull("outcome")))
    archived_df = (
        archive.read().drop("fetch_date").withColumn("outcome", lit("archived"))
    )
    return retained_table.read().unionByName(archived_df)


def _get_unarchived_snapshots(
    delivered_df: DataFrame, kept: OutputTable, archive: OutputTable
) -> DataFrame:
    """Return retained and newly delivered snapshots. Archived snapshots are never reprocessed.

    New IDs are found without reading payloads. IDs increase in arrival order, so filtering on the
    minimum new ID lets the scan skip files from earlier deliveries.
    """
    if not archive.exists():
        return delivered_df
    archived_ids_df = archive.read().select("snapshot_id")
    retained_df = (
        kept.read().select(*delivered_df.columns)
        if kept.exists()
        else delivered_df.limit(0)
    )
    known_ids_df = archived_ids_df.union(retained_df.select("snapshot_id"))
    new_ids_df = scratch.stage(
        delivered_df.select("snapshot_id").distinct().subtract(known_ids_df)
    )
    recent_df = delivered_df.where(
        col("snapshot_id") >= new_ids_df.agg(F.min("snapshot_id")).first()[0]
    )
    new_df = recent_df.join(new_ids_df, "snapshot_id", "left_semi")
    return scratch.stage(
        new_df.unionByName(
            retained_df.join(archived_ids_df, "snapshot_id", "left_anti")
        )
    )


def queue_refetches(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    queue_folder: str,
    stale_hours: int = 24,
) -> DataFrame:
    """Overwrite and return the refetch queue of missing or stale responses needed by agendas.

    A response is stale once it is `stale_hours` old at `as_of`. Later fetches count as fresh.
    """
    tables = Tables(spark, input_folder)
    snapshots_df = tables.feed_snapshots
    calendars_df = select_calendars(
        tables.subscriptions, feeds.scan_calendars(snapshots_df)
    )
    requests_df = agenda_requests(located_users(tables), calendars_df)
    queue = OutputTable(spark, queue_folder)
    queue.replace(
        requests_to_refetch(
            requests_df, snapshots_df, as_of - timedelta(hours=stale_hours)
        )
    )
    return queue.read()


def load_feed(
    spark: SparkSession, feed: str, input_folder: str, table_folder: str
) -> DataFrame:
    """Overwrite a table with the typed records of one feed, and return it."""
    if feed not in FEED_SCANNERS:
        raise ValueError(f"no feed {feed!r}; there are {', '.join(FEED_SCANNERS)}")
    table = OutputTable(spark, table_folder, _PARTITION_COLUMNS.get(feed, ()))
    table.replace(
        table.by_partition(
            FEED_SCANNERS[feed](Tables(spark, input_folder).feed_snapshots)
        )
    )
    return table.read()


def audit(spark: SparkSession, input_folder: str, findings_folder: str) -> DataFrame:
    """Write each invalid record with its problem, and return counts per user and problem."""
    findings_table = OutputTable(spark, findings_folder)
    findings_table.replace(find_invalid_records(Tables(spark, input_folder)))
    return (
        findings_table.read()
        .groupBy("user_id", "problem")
        .agg(count("*").alias("n_rows"))
    )

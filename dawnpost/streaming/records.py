"""Live tables over the activity log and completions, which contain late and duplicate records."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, struct

from dawnpost import scratch
from dawnpost.functions.columns import sum_or_null
from dawnpost.functions.instants import to_ordinal_seconds, seconds
from dawnpost.operators.activity import SPAN_COLUMNS, is_span, span_rows
from dawnpost.operators.attribution import LEAD_UP_SECONDS, completion_effort
from dawnpost.operators.completions import (
    COMPLETION_KEY,
    LIST_ITEM_KEY,
    completion_order,
)
from dawnpost.operators.days import USER_DAY, located_users, with_local_date
from dawnpost.operators.sessions import (
    SESSION_GAP_SECONDS,
    extend_sessions,
    nullify_open_ends,
)
from dawnpost.operators.tasks import with_projects
from dawnpost.session import run_concurrently
from dawnpost.skew import join_aggregated
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables
from dawnpost.sources.upserts import upsert_aggregates, upsert
from dawnpost.streaming.live import (
    DeduplicationStore,
    LiveTable,
    is_batch_pending,
    get_nearby_date_partitions,
)


class ActivityTotals(LiveTable):
    """Total seconds and span counts per user, local date and activity, from the activity stream."""

    follows = ("activity_log",)

    def __init__(self, tables: Tables, output_dir: str):
        super().__init__(tables.spark, output_dir)
        self.located = located_users(tables)
        self.spans = DeduplicationStore(
            self.spark, f"{output_dir}/spans", SPAN_COLUMNS, "ts_utc"
        )
        self.table = OutputTable(self.spark, f"{output_dir}/totals", ["local_date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return span_rows(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans_df, _ = self.spans.admit(batch_df, batch_id)
        key = [*USER_DAY, "activity"]
        partials_df = with_local_date(new_spans_df, self.located, "ts_utc").select(
            *key, "seconds", lit(1).alias("n_spans")
        )
        agg_exprs = [sum_or_null(name).alias(name) for name in ("seconds", "n_spans")]
        upsert_aggregates(self.table, partials_df, key, agg_exprs, batch=batch_id)


class CompletedTasks(LiveTable):
    """Daily lists of completed tasks for the journal, from the completions stream."""

    follows = ("completions",)

    def __init__(self, tables: Tables, output_dir: str):
        super().__init__(tables.spark, output_dir)
        self.located = located_users(tables)
        self.projects = tables.projects
        self.ticks = DeduplicationStore(
            self.spark, f"{output_dir}/completions", COMPLETION_KEY, "completed_utc"
        )
        self.table = OutputTable(self.spark, f"{output_dir}/lists", ["local_date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.dropna(subset="completed_utc")
        return timestamped_df.select(
            *COMPLETION_KEY, "project_id", "content", "completed_utc"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_completions_df, _ = self.ticks.admit(batch_df, batch_id)
        enriched_df = with_projects(
            with_local_date(new_completions_df, self.located, "completed_utc"),
            self.projects,
        )
        partials_df = enriched_df.select(
            *LIST_ITEM_KEY, *completion_order(), lit(1).alias("n_ticks")
        )
        first_completion = F.min(struct(*completion_order()))
        agg_exprs = [
            first_completion["completed_utc"].alias("completed_utc"),
            first_completion["completion_id"].alias("completion_id"),
            F.sum("n_ticks").alias("n_ticks"),
        ]
        upsert_aggregates(
            self.table, partials_df, LIST_ITEM_KEY, agg_exprs, batch=batch_id
        )

    def read(self) -> DataFrame:
        output_columns = [
            "local_date",
            "content",
            "project_name",
            "completed_utc",
            "n_ticks",
        ]
        return self.table.read().select(*COMPLETION_KEY, *output_columns)


class ActivitySessions(LiveTable):
    """Work sessions, including open ones, from the activity stream.

    A span that first arrives more than `max_delay` after its start is routed to `late_spans`.
    Lateness is evaluated per row rather than by a watermark, so the result does not depend on batch
    boundaries. Sessions are partitioned by end date, and only those a new span could extend are read.
    """

    follows = ("activity_log",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, output_dir)
        self.max_delay = max_delay
        self.spans = DeduplicationStore(
            spark, f"{output_dir}/spans", SPAN_COLUMNS, "ts_utc"
        )
        self.late = OutputTable(spark, f"{output_dir}/late_spans", ["utc_date"])
        self.table = OutputTable(spark, f"{output_dir}/sessions", ["end_date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = col("received_utc") - col("ts_utc")
        return stream_df.where(is_span()).select(
            *SPAN_COLUMNS, (delay > self.max_delay).alias("is_late")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spans_df, dates = self.spans.admit(
            batch_df.where(~col("is_late")).select(*SPAN_COLUMNS), batch_id
        )
        if is_batch_pending(self.late, batch_id):
            self._set_aside(
                batch_df.where("is_late").select(*SPAN_COLUMNS),
                new_spans_df,
                dates,
                batch_id,
            )
        reopened_df = (
            self._within_reach(new_spans_df, min(dates))
            if dates and self.table.exists()
            else None
        )
        sessions_df = extend_sessions(reopened_df, new_spans_df)
        dated_df = sessions_df.withColumn("end_date", col("end_utc").cast("date"))
        upsert(
            self.table,
            dated_df,
            ["user_id", "start_utc"],
            removing=reopened_df,
            batch=batch_id,
        )

    def read(self) -> DataFrame:
        return nullify_open_ends(self.table.read().drop("end_date"))

    def _set_aside(
        self,
        late_df: DataFrame,
        new_spans_df: DataFrame,
        span_dates: list[date],
        batch_id: int,
    ) -> None:
        """Update `late_spans` to contain only spans with no on-time duplicate in any batch."""
        late_df = late_df.distinct().withColumn("utc_date", col("ts_utc").cast("date"))
        on_time_df = self.spans.read(late_df.select("utc_date").distinct().collect())
        superseded_df = None
        if self.late.exists():
            superseded_df = self.late.read(get_nearby_date_partitions(span_dates)).join(
                new_spans_df, SPAN_COLUMNS, "left_semi"
            )
        upsert(
            self.late,
            late_df.join(on_time_df, SPAN_COLUMNS, "left_anti"),
            SPAN_COLUMNS,
            superseded_df,
            batch=batch_id,
        )

    def _within_reach(self, new_spans_df: DataFrame, min_date: date) -> DataFrame:
        min_partition = (str(min_date - timedelta(days=1)),)
        recent_df = self.table.read(
            [part for part in self.table.partitions() if part >= min_partition]
        )
        cutoff = F.min("ts_utc") - seconds(SESSION_GAP_SECONDS)
        sessions_df = join_aggregated(
            recent_df,
            new_spans_df.groupBy("user_id").agg(cutoff.alias("reach")),
            ["user_id"],
        )
        return scratch.checkpoint(
            sessions_df.where(col("end_utc") >= col("reach")).drop("reach")
        )


class CompletionEffort(LiveTable):
    """Tracked time preceding each completion, from the completions and activity streams.

    Either side can arrive first, with unbounded delay, so both are kept in deduplication stores
    instead of stream-stream join state. Each batch recomputes its new completions and any that
    shortly follow its new spans.
    """

    follows = ("completions", "activity_log")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.spans = DeduplicationStore(
            spark, f"{output_dir}/spans", SPAN_COLUMNS, "ts_utc"
        )
        self.ticks = DeduplicationStore(
            spark, f"{output_dir}/completions", COMPLETION_KEY, "completed_utc"
        )
        self.table = OutputTable(spark, f"{output_dir}/effort", ["utc_date"])

    def transform(
        self, completions_df: DataFrame, activity_log_df: DataFrame
    ) -> DataFrame:
        valid_completions_df = completions_df.select(
            *COMPLETION_KEY, "completed_utc"
        ).dropna()
        return valid_completions_df.unionByName(
            span_rows(activity_log_df), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        completions_df = batch_df.select(*COMPLETION_KEY, "completed_utc").dropna()
        (new_completions_df, completion_dates), (new_spans_df, span_dates) = (
            run_concurrently(
                self.spark,
                lambda: self.ticks.admit(completions_df, batch_id),
                lambda: self.spans.admit(span_rows(batch_df), batch_id),
            )
        )
        dates = completion_dates + span_dates

        changed_buckets_df = _explode_time_buckets(
            new_completions_df, "completed_utc", 0
        ).union(_explode_time_buckets(new_spans_df, "ts_utc", 0, 1))
        stored_completions_df = self.ticks.read(
            get_nearby_date_partitions(dates, after=1)
        )
        affected_df = scratch.checkpoint(
            _filter_by_time_buckets(
                stored_completions_df, "completed_utc", changed_buckets_df
            )
        )
        lookback_spans_df = _filter_by_time_buckets(
            self.spans.read(get_nearby_date_partitions(dates, 1, 1)),
            "ts_utc",
            _explode_time_buckets(affected_df, "completed_utc", -1, 0),
        )
        effort_df = completion_effort(
            affected_df, scratch.checkpoint(lookback_spans_df)
        )
        dated_df = effort_df.withColumn("utc_date", col("completed_utc").cast("date"))
        upsert(self.table, dated_df, COMPLETION_KEY, batch=batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("utc_date")


def _get_time_bucket(timestamp_col: str) -> Column:
    """Bucket a timestamp by the lookback duration, so matches fall in the same or next bucket."""
    return floor(to_ordinal_seconds(col(timestamp_col)) / LEAD_UP_SECONDS)


def _explode_time_buckets(
    df: DataFrame, timestamp_col: str, *offsets: int
) -> DataFrame:
    buckets = array(*(_get_time_bucket(timestamp_col) + offset for offset in offsets))
    return df.select("user_id", explode(buckets).alias("period"))


def _filter_by_time_buckets(
    df: DataFrame, timestamp_col: str, buckets_df: DataFrame
) -> DataFrame:
    bucketed_df = df.withColumn("period", _get_time_bucket(timestamp_col))
    distinct_buckets_df = scratch.stage(buckets_df.distinct())
    return bucketed_df.join(
        distinct_buckets_df, ["user_id", "period"], "left_semi"
    ).drop("period")

"""Base class and shared utilities for live tables."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dawnpost import scratch
from dawnpost.session import configure_session
from dawnpost.sources.outputs import OutputTable, Partition

# Compact a date partition after this many appends to avoid accumulating small files.
_MAX_APPENDS = 64


def is_batch_pending(table: OutputTable, batch_id: int) -> bool:
    """Return whether a micro-batch has yet to be committed to a table.

    Spark replays the unfinished batch after a restart. Each table commits the batch ID with its
    data, so the replay can skip tables that were already updated.
    """
    return table.progress().get("batch", -1) < batch_id


def get_nearby_date_partitions(
    dates: Iterable[date], before: int = 0, after: int = 0
) -> list[Partition]:
    """Return the date partitions from `before` days before to `after` days after each date."""
    offsets = [timedelta(days=n) for n in range(-before, after + 1)]
    return sorted({(day + offset,) for day in dates for offset in offsets})


class LiveTable(ABC):
    """A result table under `output_dir`, updated exactly once per micro-batch.

    It takes one stream for each input table listed in `follows`. Restarting with the same directory
    resumes from the last checkpoint.
    """

    follows: tuple[str, ...]
    output_mode = "append"
    table: OutputTable

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = configure_session(spark)
        self.folder = output_dir

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Define the transformations that run in the streaming query, before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream, writing to `table` last."""

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self.table.read().drop("bucket")

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_once)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.table, batch_id):
            with scratch.scope(self.spark):
                self.apply(batch_df, batch_id)
        else:
            # Spark's state store only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def _staged(self, batch_df: DataFrame) -> DataFrame:
        """Materialize an expensive or stateful batch once, for use outside the stream's session.

        Spark disables adaptive query execution in that session for stateful queries.
        """
        return scratch.stage(batch_df, spark=self.spark)


class DeduplicationStore:
    """A store of all distinct records seen so far, partitioned by the UTC date of `timestamp_col`.

    Duplicates can arrive arbitrarily late, so no watermark could evict them from Spark's state
    store. Files add no overhead while idle, and a batch reads only the date partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: list[str], timestamp_col: str
    ):
        self.table = OutputTable(spark, path, ["utc_date"])
        self._key = key
        self._moment = timestamp_col

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, list[date]]:
        """Deduplicate and store a batch, returning the new records and their UTC dates."""
        if is_batch_pending(self.table, batch_id):
            self._rewrite_scattered_dates()
            dated_df = batch_df.withColumn("utc_date", col(self._moment).cast("date"))
            self.table.append_new(dated_df, self._key, batch=batch_id)
        new_df, partitions = self.table.read_last_write()
        return new_df.drop("utc_date"), [
            date.fromisoformat(day) for (day,) in partitions
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return self.table.read(partitions).drop("utc_date")

    def _rewrite_scattered_dates(self) -> None:
        append_counts = Counter(
            folder.rpartition("=")[2] for folder in self.table.folders()
        )
        if partitions_to_compact := [
            (day,) for day, count in append_counts.items() if count >= _MAX_APPENDS
        ]:
            self.table.replace(
                self.table.by_partition(self.table.read(partitions_to_compact)),
                partitions_to_compact,
            )

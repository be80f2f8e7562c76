"""Streaming sources that read Parquet files as they arrive in a directory."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dawnpost.functions.instants import to_ordinal_seconds
from dawnpost.sources.folders import HadoopDirectory
from dawnpost.sources.schemas import TABLE_SCHEMAS
from dawnpost.sources.tables import Tables


def follow(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the named table from Parquet files arriving in `landing_dir`, oldest file first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay_as_stream(
    tables: Tables, table_name: str, landing_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream in arrival order, to backfill a live table.

    The rows are written to a new `landing_dir` in `n_batches` batches of similar size.
    """
    df = getattr(tables, table_name)
    if table_name == "feed_snapshots":
        arrival_order = col("snapshot_id")
    else:
        arrival_order = to_ordinal_seconds(col("received_utc"))
    probabilities = [n / n_batches for n in range(1, n_batches)]
    boundaries = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        df.where((arrival_order > lower) & (arrival_order <= upper)).write.mode(
            "append"
        ).parquet(landing_dir)
    n_files = len(HadoopDirectory(tables.spark, landing_dir).matching("*.parquet"))
    return follow(tables.spark, table_name, landing_dir, math.ceil(n_files / n_batches))

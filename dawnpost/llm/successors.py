"""Pair each document with its successor by id, using one shuffle and built-in functions.

Ids are range-partitioned by quantile, with the partition count scaled to the total text size. The
first document of each partition is replicated to the end of the previous one, so every row's
successor is in the same partition.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dawnpost.llm.frames import stage, unique_column_name

_KEY_TYPE = "struct<no_id: boolean, id: bigint, hash: bigint>"


def with_next_values(
    docs: DataFrame, columns: dict[str, Column], range_bytes: int = 16 << 20
) -> DataFrame:
    """Add each of `columns`, along with its value for the next document as `next_<name>`.

    Documents are ordered by `doc_id`, wrapping from last to first; a single document is its own
    successor. Expressions are evaluated once per document after the shuffle, so expensive ones are
    spread across all tasks. Each partition holds about `range_bytes` of text; texts are not split.

    Null ids sort last, and ties are broken by text hash. Duplicate rows are adjacent. Existing
    columns with the same names are overwritten. Empty input gives empty output.
    """
    doc_id = col("doc_id").cast("long")
    key = struct(doc_id.isNull(), zeroifnull(doc_id), xxhash64("text")).cast(_KEY_TYPE)
    start_keys = _range_start_keys(
        docs.select(key, octet_length("text")).toDF("key", "n"), range_bytes
    )
    boundaries = from_json(lit(json.dumps(start_keys)), f"array<{_KEY_TYPE}>")
    n_ranges = max(1, len(start_keys))

    key_col, range_col, replica_col = (
        unique_column_name(docs, name) for name in ("_key", "_range", "_visiting")
    )
    replica_flags = when(
        get(boundaries, range_col) == col(key_col), lit([0, 1])
    ).otherwise(lit([0]))
    window = Window.partitionBy(range_col).orderBy(replica_col, key_col)
    return (
        docs.withColumn(key_col, key)
        .withColumn(range_col, _floor_index(boundaries, n_ranges, col(key_col)))
        .withColumn(replica_col, explode(replica_flags))
        .withColumn(range_col, pmod(col(range_col) - col(replica_col), lit(n_ranges)))
        .repartitionById(n_ranges, range_col)
        .withColumns(columns)
        .withColumns({f"next_{name}": lead(name).over(window) for name in columns})
        .where(col(replica_col) == 0)
        .drop(key_col, range_col, replica_col)
    )


def _range_start_keys(key_sizes: DataFrame, range_bytes: int) -> list[dict]:
    """Return each range's first key in ascending order, collecting one small row per partition."""
    key_sizes = stage(key_sizes)
    required_partitions = math.ceil(
        (key_sizes.agg(F.sum("n")).first()[0] or 0) / range_bytes
    )
    shuffle_partitions = int(
        key_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranges = key_sizes.repartitionByRange(
        max(required_partitions, shuffle_partitions), "key"
    ).groupBy(spark_partition_id())
    min_key_rows = ranges.agg(F.min("key").alias("key")).collect()
    return [key.asDict() for key in sorted(row.key for row in min_key_rows)]


def _floor_index(sorted_array: Column, size: int, key: Column) -> Column:
    """Binary search for the index of the last element less than or equal to `key`."""

    def advance(low: Column, step: Column) -> Column:
        return when(get(sorted_array, low + step) <= key, low + step).otherwise(low)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)

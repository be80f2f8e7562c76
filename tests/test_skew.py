import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dawnpost.skew import (
    join_aggregated,
    nulls_last,
    number_rows,
    split_large_groups,
    transform_ordered_groups,
)
from tests.support import collect_sorted_rows, settings

ORDER_COLUMNS = ["place", "id"]


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: most have key 0, and most of those tie on the first sort column."""
    choice = random.Random(3).choice
    records = [
        (
            choice([0] * 40 + [1] * 10 + [*range(2, 40)]),
            choice([5, 5, 5, 1, 9]),
            n,
            choice([None, -2, 7]),
        )
        for n in range(150)
    ]
    return sorted(records, key=lambda row: row[:3])


def create_df(spark, rows):
    return spark.createDataFrame(rows, "key long, place long, id long, value long")


def groups(rows):
    return [list(group_rows) for _, group_rows in groupby(rows, lambda row: row[0])]


def test_splits_out_only_groups_over_the_limit(spark, rows):
    small_df, large_df = split_large_groups(create_df(spark, rows), ["key"], limit=40)
    assert collect_sorted_rows(large_df.select("key").distinct()) == [(0,)]
    assert small_df.count() + large_df.count() == len(rows)
    assert split_large_groups(create_df(spark, rows), ["key"], limit=150)[1] is None


def test_large_group_is_range_partitioned(spark, rows, tiny_tasks):
    def count_rows_per_range(df, window):
        return df.groupBy("key", *(["_range"] if window.in_ranges else [])).count()

    counts_df = transform_ordered_groups(
        create_df(spark, rows), ["key"], ORDER_COLUMNS, count_rows_per_range
    )
    assert counts_df.agg(F.max("count")).first()[0] < len(groups(rows)[0]) / 3


def test_running_aggregates_match_python_reference(spark, rows, tiny_tasks):
    def add_running_aggregates(df, window):
        df = window.up_to(df, total=(F.sum, col("value")))
        df = window.before(df, highest=(F.max, col("value")))
        return window.after(df, following=(F.min, struct(*ORDER_COLUMNS)))

    def get_non_null_values(group_rows):
        return [row[3] for row in group_rows if row[3] is not None]

    expected = [
        (
            row[2],
            (
                sum(get_non_null_values(group_rows[: n + 1]))
                if get_non_null_values(group_rows[: n + 1])
                else None
            ),
            max(get_non_null_values(group_rows[:n]), default=None),
            group_rows[n + 1][2] if n + 1 < len(group_rows) else None,
        )
        for group_rows in groups(rows)
        for n, row in enumerate(group_rows)
    ]
    result_df = transform_ordered_groups(
        create_df(spark, rows + rows[:60]),
        ["key"],
        ORDER_COLUMNS,
        add_running_aggregates,
    )
    assert collect_sorted_rows(
        result_df, "id", "total", "highest", "following.id"
    ) == sorted(expected)


def test_row_numbers_are_consecutive_across_ranges(spark, rows, tiny_tasks):
    numbered_df = number_rows(
        create_df(spark, rows), ["key"], [*nulls_last("value"), "id"]
    )
    expected = [
        (row[2], pos)
        for group_rows in groups(rows)
        for pos, row in enumerate(
            sorted(group_rows, key=lambda r: (r[3] is None, r[3], r[2])), 1
        )
    ]
    assert collect_sorted_rows(numbered_df, "id", "pos") == sorted(expected)


def test_join_aggregated_uses_skew_join_even_before_grouping_by_join_key(spark):
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    id_col = col("id")
    df = spark.range(90_000, numPartitions=8).withColumn("key", id_col * (id_col % 3))
    with settings(spark, cluster_like_conf):
        joined_df = join_aggregated(
            df, df.groupBy("key").agg(F.max(id_col).alias("last")), ["key"]
        )
        totals_df = joined_df.groupBy("key", id_col % 7).agg(
            F.sum("last").alias("total")
        )
        result_df = totals_df.agg(F.max("total"))
        result_df.collect()
    assert (
        "SortMergeJoin(skew=true)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )

"""Skew-aware operations on ordered groups of any size.

A window function processes a whole group in one task, and one shared account can hold a third of a
table, so group sizes are computed first. Groups that fit in a task use one shuffle and a regular
window. Larger groups are range-partitioned by their sort order and processed in parallel; each
range needs only one row of aggregates from the preceding ranges.

The group sizes also determine the partition count. By default, Spark would size partitions from
compressed bytes and the session's shuffle partition count, so each would grow with the table.

A sort order is a list of ascending columns. Use `nulls_last`, or negate a number, for other orders.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from dawnpost import scratch
from dawnpost.session import configure_session

# Maximum number of rows from one group to process in a single task.
GROUP_ROWS_SETTING = "spark.dawnpost.groupRows"
DEFAULT_GROUP_ROWS = 100_000
# Target number of rows per task, across all of its groups.
TASK_ROWS_SETTING = "spark.dawnpost.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Ranges are hash-partitioned across tasks. Using several per task balances the load.
_RANGES_PER_TASK = 4
# A scan task that shuffles to hundreds of partitions buffers all its rows to sort them. A stored
# span takes about ten bytes, so Spark's default of 128 MB per task would be about 13 million rows.
_SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "16m"}

Order = Sequence[Column | str]
# An aggregate function (F.sum, F.min or F.max) and its input column.
Aggregate = tuple[Callable[[Column], Column], Column]

# How to merge two partial results of each aggregate, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def nulls_last(name: str) -> list[Column]:
    """Return sort expressions that order a column ascending with nulls last."""
    return [col(name).isNull(), col(name)]


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a 1-based `pos`.

    `order` may include descending columns. For a `count` of up to 1000, Spark also applies the
    limit before the shuffle, so hot keys do not cause skew.
    """
    # Wrap the key in a struct so it cannot match an existing partitioning. If it did, such as
    # after a join on the key, Spark would drop both the shuffle and the pre-shuffle limit.
    row_number = F.row_number().over(Window.partitionBy(struct(*key)).orderBy(*order))
    top_df = rows.withColumn("pos", row_number).where(col("pos") <= count)
    return top_df.withColumn("pos", col("pos").cast("long"))


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key. If a shuffle is needed, each task emits one row per key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_nth", row_number).where(col("_nth") == 1).drop("_nth")


def join_aggregated(
    rows: DataFrame, summary: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a summary that was just aggregated by the join key.

    Spark splits a skewed join only if both sides come directly from a shuffle, so the summary is
    rebalanced to discard the partitioning from its aggregation.
    """
    return rows.join(summary.hint("rebalance"), key, how)


def parallelize_scan(scan_df: DataFrame) -> DataFrame:
    """Rebalance a single-partition scan ahead of expensive per-row processing."""
    return scan_df.hint("rebalance") if scan_df.rdd.getNumPartitions() == 1 else scan_df


def _group_limit(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def split_large_groups(
    rows: DataFrame, group: list[str], limit: int, weight: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by group size into (small, large), where large groups exceed `limit` rows.

    The second result is None if there are no large groups. Each row counts as `weight` rows.
    Grouping columns must not be null.
    """
    return split_by_groups(rows, _large_groups(rows, group, limit, weight))


def busy_users(sources: DataFrame) -> DataFrame | None:
    """Return users whose derived rows may not fit in one task, or None if there are none.

    Sizes are estimated from `sources` without computing the derived rows. Each source record must
    produce at most one row.
    """
    return _large_groups(sources, ["user_id"], _group_limit(sources), 1)


def split_by_groups(
    rows: DataFrame, keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (unmatched, matched) by group key; (rows, None) if `keys_df` is None."""
    if keys_df is None:
        return rows, None
    key = keys_df.columns
    return rows.join(keys_df, key, "left_anti"), rows.join(keys_df, key, "left_semi")


def _group_sizes(rows: DataFrame, group: list[str], weight: Column | int) -> DataFrame:
    return rows.groupBy(*group).agg(F.sum(lit(weight)).alias("size"))


def _large_groups(
    rows: DataFrame, group: list[str], limit: int, weight: Column | int
) -> DataFrame | None:
    large_keys_df = scratch.stage(
        _group_sizes(rows, group, weight).where(col("size") > limit).select(*group)
    )
    return None if large_keys_df.isEmpty() else large_keys_df


def num_partitions_for(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for `n_rows`, or None to let Spark choose if one is enough."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def profile_group_sizes(
    rows: DataFrame, group: list[str], weight: int
) -> tuple[DataFrame | None, int | None, int | None]:
    """Return the large group keys (or None) and the partition counts for small and large groups.

    The counts come from `num_partitions_for`. Also lowers the session's scan partition size unless
    it is explicitly configured.
    """
    configure_session(rows.sparkSession, _SMALL_SCANS)
    # All small groups are summed into a single row where `large` is null.
    large_key = when(col("size") > _group_limit(rows), struct(*group)).alias("large")
    sizes_df = (
        _group_sizes(rows, group, weight)
        .groupBy(large_key)
        .agg(F.sum("size").alias("size"))
    )
    sizes_df = scratch.stage(sizes_df)
    is_large = col("large").isNotNull()
    totals = dict(sizes_df.groupBy(is_large).sum("size").collect())
    n_small = totals.get(False, 0)
    n_large = totals.get(True, 0)
    large_keys_df = sizes_df.where(is_large).select("large.*") if n_large else None
    return (
        large_keys_df,
        num_partitions_for(rows.sparkSession, n_small),
        num_partitions_for(rows.sparkSession, n_large),
    )


def dealt(rows: DataFrame, group: list[str], n_tasks: int | None) -> DataFrame:
    """Hash-partition rows by `group` into `n_tasks` partitions, or let Spark choose if None."""
    return (
        rows.repartition(*group)
        if n_tasks is None
        else rows.repartition(n_tasks, *group)
    )


def aggregate_by_key(
    rows: DataFrame, key: list[str], n_tasks: int | None, **aggregates: Aggregate
) -> DataFrame:
    """Aggregate to one row per key across `n_tasks` partitions, or with a plain groupBy if None.

    Keys are salted with the input partition ID and pre-aggregated, so hot keys do not cause skew.
    Spark's own map-side aggregation would hold every key that a task reads in memory.
    """
    rows = rows.select(
        *key, *(value.alias(name) for name, (_, value) in aggregates.items())
    )
    agg_exprs = [
        agg_func(col(name)).alias(name) for name, (agg_func, _) in aggregates.items()
    ]

    def aggregate(df: DataFrame, columns: list[str]) -> DataFrame:
        return (
            df.groupBy(*columns).agg(*agg_exprs)
            if agg_exprs
            else df.select(*columns).distinct()
        )

    if n_tasks is None:
        return aggregate(rows, key)
    salted_key = [*key, "_origin"]
    partial_df = aggregate(
        dealt(rows.withColumn("_origin", spark_partition_id()), salted_key, n_tasks),
        salted_key,
    )
    return aggregate(dealt(partial_df, key, n_tasks), key)


def in_ranges(
    rows: DataFrame, group: list[str], order: Order, n_ranges: int | None = None
) -> DataFrame:
    """Range-partition rows and add the partition ID as `_range`. Read the result only once."""
    partition_args = [] if n_ranges is None else [n_ranges]
    partitioned_df = rows.repartitionByRange(*partition_args, *group, *order)
    return partitioned_df.withColumn("_range", spark_partition_id())


def _checkpoint_ranges(
    rows: DataFrame, group: list[str], order: Order, n_ranges: int | None = None
) -> DataFrame:
    # Range boundaries are sampled. Checkpoint so that every reader sees the same boundaries.
    return scratch.checkpoint(in_ranges(rows, group, order, n_ranges))


def _running_window(group: list[str], order: Order, exclusive: bool) -> WindowSpec:
    end = -1 if exclusive else Window.currentRow
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )


@dataclass(frozen=True)
class GroupWindow:
    """Running aggregates over ordered groups, with or without range partitioning."""

    group: list[str]
    order: Order
    in_ranges: bool = False
    n_tasks: int | None = None

    def up_to(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over the current row and all preceding rows."""
        return self._running(rows, aggregates, asc, exclusive=False)

    def before(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over all preceding rows; null for the first row."""
        return self._running(rows, aggregates, asc, exclusive=True)

    def after(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over all following rows; null for the last row."""
        return self._running(rows, aggregates, desc, exclusive=True)

    def overall(self, rows: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over each row's entire group."""
        agg_exprs = {
            name: agg_func(value) for name, (agg_func, value) in aggregates.items()
        }
        if not self.in_ranges:
            window = Window.partitionBy(*self.group)
            return rows.withColumns(
                {name: expr.over(window) for name, expr in agg_exprs.items()}
            )
        aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
        return join_aggregated(
            rows, rows.groupBy(*self.group).agg(*aliased_exprs), self.group
        )

    def _running(
        self,
        rows: DataFrame,
        aggregates: dict[str, Aggregate],
        direction: Callable[[Column | str], Column],
        exclusive: bool,
    ) -> DataFrame:
        rows = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        agg_exprs = {
            name: agg_func(col(name)) for name, (agg_func, _) in aggregates.items()
        }

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {name: expr.over(window) for name, expr in agg_exprs.items()}

        order = [direction(column) for column in self.order]
        if not self.in_ranges:
            return rows.withColumns(
                aggregate_over(_running_window(self.group, order, exclusive))
            )

        range_key = [*self.group, "_range"]
        prefix_aggs_df = (
            rows.groupBy(*range_key)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(
                aggregate_over(
                    _running_window(self.group, [direction("_range")], exclusive=True)
                )
            )
            .select(*range_key, struct(*agg_exprs).alias("_carried"))
        )
        merged_exprs = {
            name: _MERGE_FUNCTIONS[agg_func](col("_carried")[name], col(name))
            for name, (agg_func, _) in aggregates.items()
        }
        if self.n_tasks is not None:
            rows = rows.repartition(self.n_tasks, *range_key)
        return (
            rows.join(prefix_aggs_df, range_key)
            .withColumns(aggregate_over(_running_window(range_key, order, exclusive)))
            .withColumns(merged_exprs)
            .drop("_carried")
        )


def transform_ordered_groups(
    rows: DataFrame,
    group: list[str],
    order: Order,
    work: Callable[[DataFrame, GroupWindow], DataFrame],
    row_weight: int = 1,
) -> DataFrame:
    """Deduplicate `rows` and apply `work`, passing it a `GroupWindow` sorted by `order`.

    `work` must process each group independently. For groups that fit in a task, aggregating by
    `group` plus other columns needs no extra shuffle. `rows` is read again to compute group sizes,
    so checkpoint it if it is expensive. A wide row counts as `row_weight` regular rows.
    """
    large_keys_df, small_tasks, large_tasks = profile_group_sizes(
        rows, group, row_weight
    )
    small_df, large_df = split_by_groups(rows, large_keys_df)
    small_df = dealt(small_df, group, small_tasks).distinct()
    large_df = (
        None
        if large_df is None
        else aggregate_by_key(large_df, large_df.columns, large_tasks)
    )
    return walk_apart(small_df, large_df, group, order, work, large_tasks)


def walk_apart(
    small: DataFrame,
    large: DataFrame | None,
    group: list[str],
    order: Order,
    work: Callable[[DataFrame, GroupWindow], DataFrame],
    large_tasks: int | None = None,
) -> DataFrame:
    """Like `transform_ordered_groups`, for distinct rows already split by `split_by_groups`."""
    result_df = work(small, GroupWindow(group, order))
    if large is None:
        return result_df
    partitioned_df = _checkpoint_ranges(
        large, group, order, large_tasks and large_tasks * _RANGES_PER_TASK
    )
    window = GroupWindow(group, order, in_ranges=True, n_tasks=large_tasks)
    return result_df.unionByName(work(partitioned_df, window).drop("_range"))


def by_user(
    records: DataFrame, work: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `work` separately to regular and high-volume users.

    `work` must process each user independently. Regular users' records are first repartitioned by
    user, so all per-user aggregations and windows share one shuffle. `work` also receives the
    records before repartitioning, to use as `sources` for estimating group sizes.
    """
    skewed_users_df, n_tasks, _ = profile_group_sizes(records, ["user_id"], 1)
    small_df, large_df = split_by_groups(records, skewed_users_df)
    result_df = work(dealt(small_df, ["user_id"], n_tasks), small_df)
    return (
        result_df
        if large_df is None
        else result_df.unionByName(work(large_df, large_df))
    )


def number_rows(
    rows: DataFrame, group: list[str], order: Order, sources: DataFrame | None = None
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group sorted by `order`.

    For groups within a user, prefer passing `sources` to estimate sizes, as in `busy_users`.
    Otherwise, `rows` is checkpointed and counted directly.
    """
    if sources is None:
        small_df, large_df = split_large_groups(
            scratch.checkpoint(rows), group, _group_limit(rows)
        )
    else:
        small_df, large_df = split_by_groups(rows, busy_users(sources))
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    numbered_small_df = small_df.withColumn("pos", row_number.cast("long"))
    if large_df is None:
        return numbered_small_df
    window = GroupWindow(group, order, in_ranges=True)
    numbered_large_df = window.up_to(
        _checkpoint_ranges(large_df, group, order), pos=(F.sum, lit(1))
    )
    return numbered_small_df.unionByName(numbered_large_df.drop("_range"))

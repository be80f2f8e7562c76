"""Upserts into an output table that rewrite only the affected partitions.

Partition columns are treated as part of the key, and key comparison is null-safe. Other partitions
are neither read nor written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from dawnpost import scratch
from dawnpost.skew import join_aggregated
from dawnpost.sources.outputs import OutputTable, open_table

# Bucket count for new tables. Existing tables keep the count they were created with.
BUCKETS_CONFIG_KEY = "spark.dawnpost.buckets"
DEFAULT_BUCKETS = 8


def upsert(
    table: OutputTable,
    rows: DataFrame,
    key: Sequence[str],
    removing: DataFrame | None = None,
    **progress,
) -> None:
    """Upsert `rows`, replacing all existing rows whose key appears in `rows` or `removing`."""
    affected_partitions = None
    if table.exists():
        key = list(dict.fromkeys([*key, *table.partition_by]))
        rows = scratch.stage(rows)
        keys = rows.select(*key)
        if removing is not None:
            keys = keys.union(removing.select(*key))
        affected_partitions = table.partitions_of(keys)
        rows = _filter_by_keys(
            table.read(affected_partitions), keys, "left_anti"
        ).unionByName(rows)
    table.replace(table.by_partition(rows), affected_partitions, **progress)


def upsert_aggregates(
    table: OutputTable,
    partials_df: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
    **progress,
) -> None:
    """Merge partial aggregates into the stored aggregates for the same keys using `agg_exprs`."""
    combined_df = partials_df
    affected_partitions = None
    if table.exists():
        affected_partitions = table.partitions_of(partials_df)
        combined_df = partials_df.unionByName(table.read(affected_partitions))
    merged_df = combined_df.groupBy(*dict.fromkeys([*key, *table.partition_by])).agg(
        *agg_exprs
    )
    table.replace(table.by_partition(merged_df), affected_partitions, **progress)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_key = struct(*keys.columns).alias("_key")
    return join_aggregated(
        rows.select("*", join_key), keys.select(join_key).distinct(), ["_key"], how
    ).drop("_key")


class HashPartitionedTable(OutputTable):
    """A table partitioned into hash buckets of `bucket_by`, each key's user or location."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Column | str,
    ):
        super().__init__(spark, path, ["bucket"])
        configured_buckets = spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        self._n_buckets = self.progress().get("buckets", int(configured_buckets))
        self._key = list(key)
        self._owner = bucket_by

    def has_buckets(self) -> bool:
        """Return False if the table does not exist yet or another job partitioned it differently."""
        return open_table(self.spark, self.path).partition_by == self.partition_by

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        bucketed_df = self.by_partition(self._in_buckets(rows, self._owner))
        self.replace(bucketed_df, buckets=self._n_buckets)

    def read_owners(
        self, rows: DataFrame, bucket_by: Column | None = None
    ) -> DataFrame:
        """Read the buckets that `rows` hash to, optionally overriding the `bucket_by` expression."""
        bucket_keys_df = rows.select(
            self._owner if bucket_by is None else bucket_by
        ).toDF("owner")
        return self.read(
            self.partitions_of(self._in_buckets(bucket_keys_df, "owner"))
        ).drop("bucket")

    def with_current(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Union `rows` with the table's existing rows whose key appears in `keys`."""
        if not self.exists():
            return rows
        existing_df = _filter_by_keys(
            self.read_owners(keys), keys.select(*self._key), "left_semi"
        )
        return rows.unionByName(existing_df.select(*rows.columns))

    def upsert(
        self, rows: DataFrame, removing: DataFrame | None = None, **progress
    ) -> None:
        """Add the bucket column to the inputs and delegate to the module-level `upsert`."""
        if removing is not None:
            removing = self._in_buckets(removing, self._owner)
        rows = self._in_buckets(rows, self._owner)
        upsert(self, rows, self._key, removing, buckets=self._n_buckets, **progress)

    def _in_buckets(self, rows: DataFrame, bucket_by: Column | str) -> DataFrame:
        return rows.withColumn(
            "bucket", pmod(xxhash64(bucket_by), lit(self._n_buckets))
        )

"""Erase closed accounts from all stored tables and raw responses.

Replacing a table leaves its old files behind, and jobs never delete files. Erasure therefore writes
a new store in which no file ever contains an erased row. That store then replaces the input folder.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from dawnpost import scratch
from dawnpost.operators.ownership import (
    OWNER,
    closed_owners,
    summarize_erasure,
    exclude_closed_owners,
)
from dawnpost.session import run_concurrently
from dawnpost.sources.folders import HadoopDirectory
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.schemas import TABLE_SCHEMAS
from dawnpost.sources.tables import Tables

# Identifies the erasure request that a store was created for, without recording any account IDs.
_MARKER_FILE = "_erasure.json"


def erase_accounts(
    spark: SparkSession,
    user_ids: Sequence[int] | DataFrame,
    input_folder: str,
    store_folder: str,
) -> DataFrame:
    """Copy all twelve tables to a new store, excluding the given accounts, and return row counts.

    Also removes forecasts for areas that only those users saved, and all rows without an owner.
    Other rows are copied unchanged, and the input is not modified. The result counts erased and
    remaining rows per table and owner. `user_ids` may be a DataFrame with a `user_id` column.

    A rerun writes only the tables missing after an interrupted run. A target store with any other
    content is rejected, since its files could retain erased rows. Use such a store as the input
    and erase into a new one instead.
    """
    tables = Tables(spark, input_folder)
    tables.check(*TABLE_SCHEMAS)
    accounts = user_ids
    if not isinstance(accounts, DataFrame):
        accounts = spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id long"
        )
    closed_owners_df = scratch.stage(closed_owners(accounts, tables.locations))
    _claim_target_store(HadoopDirectory(spark, store_folder), closed_owners_df)

    def copy_filtered_table(name: str) -> DataFrame:
        target_table = OutputTable(spark, f"{store_folder}/{name}")
        if not target_table.exists():
            target_table.replace(
                exclude_closed_owners(source_dfs[name], closed_owners_df)
            )
        return target_table.read()

    source_dfs = {name: getattr(tables, name) for name in TABLE_SCHEMAS}
    target_dfs = run_concurrently(
        spark, *(partial(copy_filtered_table, name) for name in TABLE_SCHEMAS)
    )
    return summarize_erasure(
        source_dfs, dict(zip(TABLE_SCHEMAS, target_dfs, strict=True)), closed_owners_df
    )


def _claim_target_store(store: HadoopDirectory, closed_owners_df: DataFrame) -> None:
    checksums = (bit_xor(xxhash64(lit(salt), *OWNER)) for salt in (0, 1))
    marker_json = json.dumps(
        {"owners": closed_owners_df.agg(count("*"), *checksums).first()}
    )
    if not store.matching("[^.]*"):
        store.create(_MARKER_FILE, marker_json)
    if store.read(_MARKER_FILE) != marker_json:
        raise ValueError(
            f"{store.path} is not empty, nor from this erasure; name a new store"
        )

"""Resolve row ownership and determine whose data to erase when accounts are closed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from dawnpost.functions.columns import union_by_name

OWNER = ["owner_kind", "owner_id"]
_USER, _AREA, _NOBODY = "user", "area", "nobody"


def with_owner(df: DataFrame) -> DataFrame:
    """Add each row's owner: its `user`, falling back to its forecast `area` and then `nobody`."""

    def col_or_null(name: str) -> Column:
        return col(name) if name in df.columns else lit(None).cast("long")

    user_id = col_or_null("user_id")
    location_id = col_or_null("location_id")
    owner_kind = (
        when(user_id.isNotNull(), _USER)
        .when(location_id.isNotNull(), _AREA)
        .otherwise(_NOBODY)
    )
    return df.withColumns(
        {"owner_kind": owner_kind, "owner_id": coalesce(user_id, location_id)}
    )


def closed_owners(closed_accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct users of `closed_accounts` and the areas saved only by those users."""
    closed_users = (
        closed_accounts.select(col("user_id").cast("long")).dropna().distinct()
    )
    saved_locations = locations.select("user_id", "location_id").dropna()
    orphaned_areas = (
        saved_locations.join(
            closed_users.withColumn("closed", lit(True)), "user_id", "left"
        )
        .groupBy("location_id")
        .agg(bool_and(isnotnull("closed")).alias("deserted"))
        .where("deserted")
    )
    return (
        with_owner(closed_users)
        .select(*OWNER)
        .union(with_owner(orphaned_areas).select(*OWNER))
    )


def exclude_closed_owners(df: DataFrame, owners_to_erase: DataFrame) -> DataFrame:
    """Drop the rows of `owners_to_erase`, preserving duplicates among the remaining rows.

    Rows without an owner are also dropped, since they could belong to anyone.
    """
    owned_rows = with_owner(df).where(isnotnull("owner_id"))
    return owned_rows.join(owners_to_erase, OWNER, "left_anti").select(*df.columns)


def summarize_erasure(
    tables_before: dict[str, DataFrame],
    tables_after: dict[str, DataFrame],
    owners_to_erase: DataFrame,
) -> DataFrame:
    """Count erased and retained rows per `table_name` and owner.

    `n_erased` is computed from `tables_before` and `n_kept` from `tables_after`.
    """

    def count_by_owner(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
        owners = (
            with_owner(df).select(lit(name).alias("table_name"), *OWNER)
            for name, df in tables.items()
        )
        return (
            union_by_name(*owners)
            .groupBy("table_name", *OWNER)
            .agg(count("*").alias(count_col))
        )

    counts_before = count_by_owner(tables_before, "n_erased").join(
        owners_to_erase.withColumn("closed", lit(True)), OWNER, "left"
    )
    erased_counts = counts_before.where(col("closed") | isnull("owner_id"))
    count_cols = (zeroifnull(name).alias(name) for name in ("n_erased", "n_kept"))
    return union_by_name(erased_counts, count_by_owner(tables_after, "n_kept")).select(
        "table_name", *OWNER, *count_cols
    )

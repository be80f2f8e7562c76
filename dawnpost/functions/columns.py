"""General-purpose DataFrame and Column helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, struct, try_sum, when


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once per row.

    Spark inlines a column's expression into every filter on it, including inferred filters, which
    can parse the same payload five times. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_columns = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_columns, inline(array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_or_null(column: Column | str) -> Column:
    """Sum a column, returning null on overflow or any null input (e.g. an earlier overflow)."""
    return when(count(column) == count("*"), try_sum(column))

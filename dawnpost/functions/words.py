"""Word tokenization for titles and task text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    sort_array,
    translate,
)


def tokenize_words(value: Column) -> Column:
    """Split `value` into alphanumeric tokens, lowercasing ASCII letters only.

    No other normalization is applied. Null input yields an empty array.
    """
    lowercased = translate(
        coalesce(value, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{Nd}]+"), 0)


def words(value: Column) -> Column:
    """Return the sorted, distinct tokens in `value`."""
    return sort_array(array_distinct(tokenize_words(value)))

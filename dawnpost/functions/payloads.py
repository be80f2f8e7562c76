"""JSON validation and parsing that never fails the job on bad input."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    isnull,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from dawnpost.functions.columns import with_columns_evaluated_once
from dawnpost.functions.display import concat_or_null

# Spark writes JSON timestamps with millisecond precision by default.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS_SQL = "map('columnNameOfCorruptRecord', 'unread')"
# Captures a JSON string up to its closing quote.
_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+)"'
# Matches a string without its trailing-space marker, or any value that is not an object or array.
_SCALAR_PATTERN = r"(?s)\A(?:.*(?= \z)|[^\[{].*)"


def is_json(payload: Column) -> Column:
    """Check whether `payload` is exactly one well-formed JSON value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the payload
    is parsed as the first element of an array whose only other element must be a sentinel. The
    sentinel is the payload's own hash, so the payload cannot spoof it.
    """
    sentinel = xxhash64(payload).cast("string")
    items = from_json(
        concat_or_null("[", payload, ',"', sentinel, '"]'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def first_character(payload: Column) -> Column:
    """Return the first non-whitespace character, which distinguishes an object from an array."""
    return regexp_extract(payload, r"\A\s*(.)", 1)


def decode(df: DataFrame, schema: str, only_if: Column | None = None) -> DataFrame:
    """Parse the well-formed JSON in `payload` into a typed `body` column.

    If `only_if` is given, only matching rows are parsed. A value that does not match its declared
    type becomes null without affecting other values. Plain `from_json` would drop the whole array
    containing such a value, and would accept an object or array as a string. The few payloads that
    may be affected are reparsed level by level, which is slower but casts each value independently
    and consistently.
    """
    payload = col("payload") if only_if is None else when(only_if, col("payload"))
    parsed = from_json(
        concat_or_null('{"body":', payload, "}"),
        f"body {schema}, mistyped string",
        {"columnNameOfCorruptRecord": "mistyped"},
    )
    needs_fallback_sql, fallback_sql = _build_fallback_parse_sql(schema)
    # Mark each string with a trailing space to distinguish it from a serialized object or array.
    marked = when(
        expr(needs_fallback_sql), regexp_replace(payload, _STRING_PATTERN, '$1 "')
    )
    body = when(isnull("marked"), col("parsed.body")).otherwise(expr(fallback_sql))
    prepared_df = df.withColumn("parsed", parsed).withColumn("marked", marked)
    return with_columns_evaluated_once(prepared_df, body=body).drop("parsed", "marked")


@cache
def _build_fallback_parse_sql(schema: str) -> tuple[str, str]:
    """Build SQL for the fallback condition and for the value-by-value fallback parse."""
    dtype = DataType.fromDDL(schema)
    needs_fallback_sql = f"parsed.mistyped IS NOT NULL OR {_has_bracketed_string_sql('parsed.body', dtype)}"
    return needs_fallback_sql, _build_cast_sql("rtrim(marked)", dtype)


def _has_bracketed_string_sql(value: str, dtype: DataType) -> str:
    match dtype:
        case ArrayType():
            return f"exists({value}, item -> {_has_bracketed_string_sql('item', dtype.elementType)})"
        case StructType():
            return " OR ".join(
                _has_bracketed_string_sql(f"{value}.`{f.name}`", f.dataType)
                for f in dtype
            )
        case StringType():
            return f"substring({value}, 1, 1) IN ('{{', '[')"
    return "false"


def _build_cast_sql(json_expr: str, dtype: DataType) -> str:
    """Build SQL that casts `json_expr` to `dtype`. Every JSON string must end in a space marker."""
    non_string_expr = f"if({json_expr} LIKE '% ', NULL, {json_expr})"
    match dtype:
        case ArrayType():
            items = f"from_json({non_string_expr}, 'array<string>')"
            return f"transform({items}, item -> {_build_cast_sql('item', dtype.elementType)})"
        case StructType():
            string_schema = ", ".join(f"`{name} ` string" for name in dtype.names)
            record = f"from_json({non_string_expr}, '{string_schema}, unread string', {_CORRUPT_RECORD_OPTIONS_SQL})"
            fields = (
                f"'{f.name}', {_build_cast_sql(f'record.`{f.name} `', f.dataType)}"
                for f in dtype
            )
            typed_struct = f"named_struct({', '.join(fields)})"
            is_parsed = "record IS NOT NULL AND record.unread IS NULL"
            return f"transform(array({record}), record -> if({is_parsed}, {typed_struct}, NULL))[0]"
    value = f"get(regexp_extract_all({json_expr}, r'{_SCALAR_PATTERN}', 0), 0)"
    return f"try_cast({value} AS {dtype.simpleString()})"

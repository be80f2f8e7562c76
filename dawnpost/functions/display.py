"""Formatting helpers for times, numbers and text in digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    concat_ws,
    lit,
    lpad,
    minute,
    replace,
    when,
)

# HTML special characters and their entities. The ampersand comes first to avoid double escaping.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def _to_columns(parts: tuple[Column | str, ...]) -> list[Column]:
    return [lit(part) if isinstance(part, str) else part for part in parts]


def text(*parts: Column | str) -> Column:
    """Concatenate string literals, string columns and string arrays, skipping nulls."""
    return concat_ws("", *_to_columns(parts))


def concat_or_null(*parts: Column | str) -> Column:
    """Concatenate string literals and string columns, returning null if any part is null."""
    return concat(*_to_columns(parts))


def escape(value: Column) -> Column:
    """Escape `value` for use between HTML tags."""
    for character, entity in _HTML_ESCAPES:
        value = replace(value, lit(character), lit(entity))
    return value


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


# Avoid date_format: it converts through the session time zone and shifts times in a DST gap.
def format_time_24h(reading: Column) -> Column:
    """Format a local timestamp as 24-hour time, e.g. 21:05."""
    return concat_or_null(
        _pad_two_digits(F.hour(reading)), ":", _pad_two_digits(minute(reading))
    )


def clock_12(reading: Column) -> Column:
    """Format a local timestamp as 12-hour time, e.g. 09:05 PM."""
    hour = F.hour(reading)
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return concat_or_null(
        _pad_two_digits((hour + 11) % 12 + 1),
        ":",
        _pad_two_digits(minute(reading)),
        am_pm,
    )


def format_integer(value: Column) -> Column:
    """Format `value` as an integer truncated toward zero, or return null if it is not finite."""
    return value.try_cast("long").cast("string")


def minutes(total_seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half to even to one decimal place.

    The result is a decimal because binary floating point cannot represent most ties exactly.
    """
    return bround(total_seconds.cast("decimal(19,0)") / 60, 1)

"""Emoji glyphs for weather conditions and moon phases."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, get, lit, rint, try_element_at, when

# Maps the weather service's condition codes to glyphs. U+FE0F selects emoji presentation.
CONDITION_GLYPHS = {
    "clear-day": "☀\ufe0f",
    "clear-night": "🌕",
    "rain": "☔",
    "sleet": "☔",
    "snow": "❄\ufe0f",
    "wind": "💨",
    "fog": "🌫\ufe0f",
    "cloudy": "☁\ufe0f",
    "partly-cloudy-day": "⛅",
    "partly-cloudy-night": "⛅",
}

# One glyph per eighth of the lunar cycle, from new moon to new moon.
MOON_PHASE_GLYPHS = ("🌑", "🌒", "🌓", "🌔", "🌕", "🌖", "🌗", "🌘", "🌑")

# Glyphs for the weather entries on a timeline.
SUNRISE = "🌅"
SUNSET = "🌇"
LOW = "🌡\ufe0f⬇\ufe0f"
HIGH = "🌡\ufe0f⬆\ufe0f"


def condition_glyph(icon: Column) -> Column:
    """Return the glyph for a condition code, or null if the code is unknown."""
    return try_element_at(create_map(*map(lit, chain(*CONDITION_GLYPHS.items()))), icon)


def moon_bucket(phase: Column) -> Column:
    """Round `phase` to the nearest eighth (0 to 8, ties to even); return null if out of range."""
    bucket = rint(phase * 8)
    return when(bucket.between(0, 8), bucket.cast("long"))


def moon_glyph(phase: Column) -> Column:
    """Return the glyph for a moon phase between 0 and 1."""
    return get(lit(list(MOON_PHASE_GLYPHS)), moon_bucket(phase).cast("int"))

from datetime import date, datetime

import pytest

from dawnpost.functions import glyphs
from dawnpost.plans.weather.queries import weather_report_html, weather_report_text
from tests.support import evaluate_column_function, write_tables


def test_moon_phases_round_to_nearest_eighth_with_ties_to_even(spark):
    phases = [
        0.0,
        0.0625,
        0.1875,
        0.3125,
        0.5,
        0.9375,
        1.0625,
        -0.05,
        1.07,
        -0.1,
        float("nan"),
    ]
    buckets = evaluate_column_function(spark, glyphs.moon_bucket, "double", phases)
    assert buckets == [0, 0, 2, 2, 4, 8, 8, 0, None, None, None]


def test_unknown_conditions_have_no_glyph(spark):
    actual = evaluate_column_function(
        spark, glyphs.condition_glyph, "string", ["sleet", "snow", "hail", None]
    )
    assert actual == ["☔", "❄️", None, None]


@pytest.mark.parametrize(
    ("alerts", "items", "lines"),
    [
        (None, "<li>No Alerts\n</li>", "No Alerts\n"),
        ([], "", ""),
        (["b<", None, "a"], "<li>b&lt;\n</li><li>a\n</li>", "b<\na\n"),
    ],
)
def test_renders_html_and_text_reports(spark, tmp_path, alerts, items, lines):
    forecast = {
        "location_id": 7,
        "forecast_date": date(2024, 3, 10),
        "fetched_at": datetime(2024, 3, 10),
        "week_summary": "Wet & windy",
        "icon": "rain",
        "temp_high": 41.9,
        "temp_high_utc": datetime(2024, 3, 10, 9),
        "temp_low": -0.4,
        "alerts": alerts,
    }
    data_dir = write_tables(
        tmp_path,
        users=[(1, None, None, "Home"), (2, None, None, "Home")],
        locations=[
            (1, "Home", 7, None, None, "Asia/Kolkata"),
            (2, "Home", 8, None, None, "UTC"),
        ],
        forecasts=[forecast],
    )
    html_prefix = "<li>Next 7 days: Wet &amp; windy\n</li><li>Today(Sunday),  ☔\n</li>"
    text_prefix = "Wet & windy\nToday(Sun),  High of 41 at 14:30, low of 0 at .\n"
    assert weather_report_html(spark, data_dir).collect() == [(1, html_prefix + items)]
    assert weather_report_text(spark, data_dir).collect() == [(1, text_prefix + lines)]

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from dawnpost.functions import display, instants
from dawnpost.plans.activity.queries import hourly_activity
from dawnpost.plans.events.queries import day_bounds
from tests.support import evaluate_column_function, collect_sorted_rows, write_tables


def test_only_iana_timezone_names_are_valid(spark):
    valid = [
        "UTC",
        "America/Havana",
        "America/Argentina/Salta",
        "Etc/GMT+5",
        "US/Pacific",
        "EST",
    ]
    invalid = [
        None,
        "",
        "utc",
        "america/havana",
        " UTC",
        "UTC\n",
        "+01:00",
        "UTC+1",
        "PST",
        "A/B",
    ]
    actual = evaluate_column_function(
        spark, instants.known_zone, "string", valid + invalid
    )
    assert actual == valid + [None] * len(invalid)


def test_equivalent_timestamp_strings_parse_to_same_instant(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.000Z",
        "2024-03-09T18:30:00-08:00",
        "2024-03-10T08:15:00.0+05:45",
        "2024-03-10T02:00:00-00:30",
    ]
    actual = evaluate_column_function(
        spark, instants.parse_instant, "string", timestamps
    )
    assert set(actual) == {datetime(2024, 3, 10, 2, 30)}


def test_invalid_timestamps_and_dates_parse_to_null(spark):
    timestamps = [
        "2024-02-30T10:00:00",
        "2024-03-10T24:00:00",
        "2024-03-10T23:59:60Z",
        "2024-03-10 10:00:00",
        "2024-03-10T10:00",
        "2024-03-10T10:00:00.1234567",
        "2024-03-10T10:00:00+0100",
        "2024-03-10T10:00:00+01:60",
        "２０２４-03-10T10:00:00",
    ]
    dates = [
        "2023-02-29",
        "2024-3-1",
        "2024-03-10T00:00:00",
        "2024-03-10\n",
        "0000-01-01",
        "",
    ]
    assert set(
        evaluate_column_function(spark, instants.parse_instant, "string", timestamps)
    ) == {None}
    assert set(
        evaluate_column_function(spark, instants.parse_date, "string", dates)
    ) == {None}


def test_epoch_seconds_out_of_range_are_null(spark):
    actual = evaluate_column_function(
        spark, instants.from_epoch, "long", [-1, 1_710_037_800, 2**62]
    )
    assert actual == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]


def test_formats_12_hour_time(spark):
    timestamps = [datetime(2024, 3, 10, hour, 5) for hour in (0, 2, 12, 23)]
    actual = evaluate_column_function(
        spark, display.clock_12, "timestamp_ntz", timestamps
    )
    assert actual == ["12:05 AM", "02:05 AM", "12:05 PM", "11:05 PM"]


def test_minutes_round_half_even_without_scientific_notation(spark):
    seconds = [7, 9, 15, 27, 45, 3600, 6 * 10**17]
    actual = evaluate_column_function(
        spark, lambda s: display.minutes(s).cast("string"), "long", seconds
    )
    assert actual == ["0.1", "0.2", "0.2", "0.4", "0.8", "60.0", "10000000000000000.0"]


def write_single_user_tables(data_dir, zone, **extra_tables):
    locations = [(1, "Home", 1, None, None, zone)]
    return write_tables(
        data_dir, users=[(1, None, None, "Home")], locations=locations, **extra_tables
    )


@pytest.mark.parametrize(
    ("zone", "day", "first_hour_utc", "hours"),
    [
        ("America/Los_Angeles", date(2024, 3, 10), 8, 23),
        ("America/Los_Angeles", date(2024, 11, 3), 7, 25),
        ("America/Havana", date(2024, 3, 10), 5, 23),
        ("America/Havana", date(2024, 11, 3), 4, 25),
    ],
)
def test_day_bounds_on_dst_transitions(
    spark, tmp_path, zone, day, first_hour_utc, hours
):
    midnight = datetime(day.year, day.month, day.day)
    [bounds] = day_bounds(
        spark, write_single_user_tables(tmp_path, zone), midnight.replace(hour=15)
    ).collect()
    assert bounds.local_date == day
    assert bounds.d0 == midnight.replace(hour=first_hour_utc)
    assert bounds.d1 - bounds.d0 == timedelta(hours=hours)
    assert bounds.d2 - bounds.d1 == timedelta(hours=24)


def test_as_of_accepts_any_timezone(spark, tmp_path):
    data_dir = write_single_user_tables(tmp_path, "UTC")
    as_of = datetime(2024, 3, 10, 23, 0, tzinfo=UTC).astimezone(
        timezone(timedelta(hours=9))
    )
    assert day_bounds(spark, data_dir, as_of).first().local_date == date(2024, 3, 10)


def test_hourly_activity_handles_half_hour_dst_transition(spark, tmp_path):
    # At 15:00 UTC, local time on Lord Howe Island falls back from 02:00 to 01:30.
    start = datetime(2024, 4, 6, 13, 30)
    log = [(1, start, "edit", 3 * 3600, start)]
    hourly_df = hourly_activity(
        spark,
        write_single_user_tables(tmp_path, "Australia/Lord_Howe", activity_log=log),
    )
    minutes_df = hourly_df.withColumn("minutes", col("seconds") / 60)
    assert collect_sorted_rows(minutes_df, "local_hour", "minutes") == [
        (0, 30),
        (1, 90),
        (2, 60),
    ]

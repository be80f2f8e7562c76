"""Resolve user locations and compute the UTC boundaries of their local days."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, least, lit, sequence

from dawnpost import scratch
from dawnpost.functions.columns import with_columns_evaluated_once
from dawnpost.functions.instants import (
    local_to_utc,
    instant,
    known_zone,
    local_date,
    to_naive_utc,
)
from dawnpost.sources.tables import Tables

# Upper bounds on local day length and UTC offset across all time zones.
MAX_DAY_LENGTH = timedelta(hours=27)
MAX_UTC_OFFSET = timedelta(hours=16)

USER_DAY = ["user_id", "local_date"]

# Maximum user count at which a single-day run lets Spark broadcast per-user tables.
BROADCAST_USERS_SETTING = "spark.dawnpost.broadcastUsers"
DEFAULT_BROADCAST_USERS = 10_000

_REFERENCE_DATE = date(2000, 1, 1)


def resolve_locations(users: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the saved location that each user has selected.

    Users with no matching location or an invalid time zone are dropped and receive no digest.
    """
    selected = locations.join(users, ["user_id", "location"], "left_semi")
    return with_columns_evaluated_once(selected, tz=known_zone(col("tz"))).where(
        col("tz").isNotNull()
    )


def located_users(tables: Tables) -> DataFrame:
    """Return the users who receive digests, with their location and time zone."""
    return resolve_locations(tables.users, tables.locations)


def with_local_date(
    rows: DataFrame, user_locations: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add `tz` and `local_date`, dropping rows with a null `timestamp_col` or no user location."""
    rows_with_tz = rows.where(col(timestamp_col).isNotNull()).join(
        user_locations.select("user_id", "tz"), "user_id"
    )
    return rows_with_tz.withColumn(
        "local_date", local_date(col(timestamp_col), col("tz"))
    )


def day_bounds(user_locations: DataFrame, as_of: Column) -> DataFrame:
    """Add each user's `local_date` at `as_of` and the UTC day boundaries `d0`, `d1` and `d2`.

    These mark the start of today, tomorrow and the day after. Date arithmetic is done before
    converting to UTC, so 23- and 25-hour DST days are handled correctly.
    """
    tz = col("tz")
    return (
        user_locations.withColumn("as_of_utc", as_of)
        .withColumn("local_date", local_date(col("as_of_utc"), tz))
        .withColumns(
            {f"d{n}": local_to_utc(date_add("local_date", n), tz) for n in range(3)}
        )
    )


@dataclass(frozen=True)
class Days:
    """The local days that a run covers.

    `bounds` has one row per user, giving the date range `local_date` to `last_date`, or `d0` to
    `d1` in UTC. `only` optionally restricts the range to specific user-date pairs. `earliest` and
    `latest` bound the ranges of all users; as literals, they can be pushed down to the file scan,
    unlike bounds that come from a join. If `shuffled` is set, `for_join` prevents broadcast joins.
    """

    bounds: DataFrame
    earliest: datetime
    latest: datetime
    only: DataFrame | None = None
    shuffled: bool = False

    @classmethod
    def at(cls, user_locations: DataFrame, as_of: datetime) -> "Days":
        """Create a range covering each user's local date at `as_of`."""
        as_of = to_naive_utc(as_of)
        bounds = day_bounds(user_locations, instant(as_of)).withColumn(
            "last_date", col("local_date")
        )
        return cls(bounds, as_of - MAX_DAY_LENGTH, as_of + MAX_DAY_LENGTH)

    @classmethod
    def at_local_time(
        cls, user_locations: DataFrame, day: date, time_of_day: time
    ) -> "Days":
        """Create a range covering `day`, as of `time_of_day` in each user's time zone."""
        as_of = local_to_utc(instant(datetime.combine(day, time_of_day)), col("tz"))
        bounds = day_bounds(user_locations, as_of).withColumn(
            "last_date", col("local_date")
        )
        return cls(bounds, *_padded_utc_bounds(day, day))

    @classmethod
    def between(
        cls, user_locations: DataFrame, start_date: date, end_date: date
    ) -> "Days":
        """Create a range from `start_date` to `end_date`, inclusive, for all users."""
        tz = col("tz")
        # Cast from strings: date literals go through Java's legacy calendar, which skips some dates.
        start_lit, end_lit = (
            lit(day.isoformat()).cast("date") for day in (start_date, end_date)
        )
        bounds = user_locations.withColumns(
            {
                "local_date": start_lit,
                "last_date": end_lit,
                "d0": local_to_utc(start_lit, tz),
                "d1": local_to_utc(date_add(end_lit, 1), tz),
            }
        )
        return cls(bounds, *_padded_utc_bounds(start_date, end_date))

    @classmethod
    def listed(cls, user_locations: DataFrame, user_days: DataFrame) -> "Days":
        """Create a range limited to located users' (`user_id`, `local_date`) pairs in `user_days`."""
        only = scratch.stage(user_days.select(*USER_DAY).distinct())
        min_date, max_date = only.select(
            F.min("local_date"), F.max("local_date")
        ).first()
        full_range = cls.between(
            user_locations, min_date or _REFERENCE_DATE, max_date or _REFERENCE_DATE
        )
        return replace(full_range, only=only)

    def up_to(self, as_of: datetime) -> "Days":
        """Return a copy that excludes days after each user's local date at `as_of`."""
        tz = col("tz")
        bounds = (
            self.bounds.withColumn("today", local_date(instant(as_of), tz))
            .withColumn("last_date", least("last_date", "today"))
            .withColumn("d1", local_to_utc(date_add("last_date", 1), tz))
            .where(col("local_date") <= col("today"))
        )
        latest = min(self.latest, to_naive_utc(as_of) + MAX_DAY_LENGTH)
        return replace(self, bounds=bounds.drop("today"), latest=latest)

    def staged(self) -> "Days":
        """Return a copy with `bounds` materialized, for jobs that join it repeatedly.

        Sets `shuffled` for single-day runs with many users. Tables such as bounds and projects
        compress so well that Spark underestimates their size and would collect them on the driver
        for every broadcast join. That is worthwhile for a long history, but a single day's records
        are barely larger than those tables.
        """
        bounds = scratch.stage(self.bounds)
        max_users = bounds.sparkSession.conf.get(
            BROADCAST_USERS_SETTING, str(DEFAULT_BROADCAST_USERS)
        )
        is_one_day = self.latest - self.earliest <= MAX_DAY_LENGTH + 2 * MAX_UTC_OFFSET
        return replace(
            self, bounds=bounds, shuffled=is_one_day and bounds.count() > int(max_users)
        )

    def for_join(self, rows: DataFrame) -> DataFrame:
        """Add a sort-merge join hint if `shuffled`. Use for inputs that scale with user count."""
        return rows.hint("merge") if self.shuffled else rows

    def of_users(self, users: DataFrame) -> "Days":
        """Return a staged copy restricted to the given `users`."""
        return replace(
            self, bounds=self.bounds.join(users, "user_id", "left_semi")
        ).staged()

    def dates(self, user_attributes: DataFrame | None = None) -> DataFrame:
        """Return one row per user and covered `local_date`, joined to `user_attributes` if given.

        The join runs before the dates are exploded. Spark's size estimate ignores that fan-out, so
        it could otherwise broadcast the exploded side.
        """
        if self.only is None:
            user_dates = self.bounds
            dates = sequence("local_date", "last_date")
        else:
            user_dates = self.only
            dates = array("local_date")
        user_dates = user_dates.select("user_id", dates.alias("dates"))
        if user_attributes is not None:
            user_dates = user_dates.join(self.for_join(user_attributes), "user_id")
        return user_dates.withColumn("local_date", explode("dates")).drop("dates")

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Inner join `rows` to `bounds` on `user_id`, adding the given `columns`."""
        return rows.join(
            self.for_join(self.bounds.select("user_id", *columns)), "user_id"
        )

    def near(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        """Prefilter `rows` to the global time range, using a predicate that can be pushed down."""
        return rows.where(
            col(timestamp_col).between(instant(self.earliest), instant(self.latest))
        )

    def records(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        """Keep rows whose `timestamp_col` falls on a covered day, and add `tz` and `local_date`."""
        ts = col(timestamp_col)
        rows_in_range = (
            self.attach(self.near(rows, timestamp_col), "tz", "d0", "d1")
            .where((ts >= col("d0")) & (ts < col("d1")))
            .select(*rows.columns, "tz", local_date(ts, col("tz")).alias("local_date"))
        )
        return (
            rows_in_range
            if self.only is None
            else rows_in_range.join(self.only, USER_DAY, "left_semi")
        )


def today(tables: Tables, as_of: datetime) -> Days:
    """Return the range covering each located user's local date at `as_of`."""
    return Days.at(located_users(tables), as_of)


def _padded_utc_bounds(start_date: date, end_date: date) -> tuple[datetime, datetime]:
    start = max(datetime.combine(start_date, time.min), datetime.min + MAX_UTC_OFFSET)
    end = min(datetime.combine(end_date, time.max), datetime.max - MAX_UTC_OFFSET)
    return start - MAX_UTC_OFFSET, end + MAX_UTC_OFFSET

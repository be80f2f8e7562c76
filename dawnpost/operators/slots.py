"""Compute tracked time in the hour after each event starts.

Events have no end time, so a slot is the hour from an event's start. Each user's slots are grouped
into five-minute buckets, bounded by their `first` and `last` starts. Spans are joined to buckets,
which limits a short span's join fan-out to about a dozen rows even in a dense calendar. Within a
bucket, tracked time is computed for each whole second in which a slot starts, then adjusted for
sub-second starts with a running sum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.instants import (
    from_ordinal_seconds,
    to_ordinal_seconds,
    seconds,
    seconds_between,
)
from dawnpost.operators.activity import span_end, span_rows, top_activity
from dawnpost.skew import join_aggregated

SLOT_SECONDS = 3600

_BUCKET_SECONDS = 300
# Longer spans are joined to all of their user's buckets instead of being exploded into hours.
_LONG_SPAN_SECONDS = 7 * 86_400
_SLOT_KEY = ["user_id", "start_utc"]
_BUCKET_KEY = ["user_id", "first"]
_SECOND_KEY = ["user_id", "second"]


def _bucket_slots(slots: DataFrame) -> DataFrame:
    """Return one row per bucket, truncating `first` to the second if it has multiple slots.

    `offsets` lists the whole-second offsets from `first` in which slots start. `uneven` is the
    subset in which a slot starts at a fractional second.
    """
    start = col("start_utc")
    second = col("second")
    is_single_slot = F.min(start) == F.max(start)
    buckets = slots.groupBy("user_id", floor(second / _BUCKET_SECONDS)).agg(
        when(is_single_slot, F.min(start))
        .otherwise(from_ordinal_seconds(F.min(second)))
        .alias("first"),
        F.max(start).alias("last"),
        F.min(second).alias("origin"),
        collect_set(second).alias("offsets"),
        collect_set(when(start != from_ordinal_seconds(second), second)).alias(
            "uneven"
        ),
    )
    offsets = (
        transform(name, lambda x: x - col("origin")).alias(name)
        for name in ("offsets", "uneven")
    )
    return buckets.select(*_BUCKET_KEY, "last", *offsets)


def _slot_end(start_column: str) -> Column:
    return col(start_column) + seconds(SLOT_SECONDS)


def _overlap_seconds(start_column: str, end: Column) -> Column:
    """Return the overlap between a span and an interval, in whole seconds."""
    overlap = seconds_between(greatest(start_column, "ts_utc"), least(end, "span_end"))
    return greatest(overlap, lit(0))


def _join_overlapping_buckets(spans: DataFrame, buckets: DataFrame) -> DataFrame:
    """Range-join spans to overlapping buckets, matching each pair only in its first shared hour."""

    def to_hour_bin(timestamp: Column) -> Column:
        return floor(to_ordinal_seconds(timestamp) / 3600)

    def list_hour_bins(start_column: str, end_column: str) -> Column:
        return sequence(to_hour_bin(col(start_column)), to_hour_bin(col(end_column)))

    wildcard_bin = array(lit(-1))
    is_long = col("seconds") > _LONG_SPAN_SECONDS
    span_bins = posexplode(
        when(is_long, wildcard_bin).otherwise(list_hour_bins("ts_utc", "span_end"))
    )
    bucket_bins = posexplode(
        concat(list_hour_bins("first", "bundle_end"), wildcard_bin)
    )
    bucket_ranges = buckets.drop("offsets").withColumn("bundle_end", _slot_end("last"))
    return (
        spans.select("*", span_bins.alias("span_hour", "hour"))
        .join(
            bucket_ranges.select("*", bucket_bins.alias("bundle_hour", "hour")),
            ["user_id", "hour"],
        )
        .where(least("span_hour", "bundle_hour") == 0)
        .where((col("ts_utc") < col("bundle_end")) & (col("first") < col("span_end")))
    )


def _candidate_activities(overlaps: DataFrame) -> DataFrame:
    """Return the activities that could rank first in at least one slot of a bucket.

    An activity's lower bound is its time in the intersection of all slots, and its upper bound is
    its time in the whole bucket. It is pruned if its upper bound ranks below another's lower bound.
    """
    upper_bound = _overlap_seconds("first", _slot_end("last"))
    lower_bound = _overlap_seconds("last", _slot_end("first"))
    bounds = overlaps.groupBy(*_BUCKET_KEY, "activity").agg(
        F.sum(upper_bound).alias("most"), F.sum(lower_bound).alias("least")
    )

    def sort_key(bound_column: str) -> Column:
        return struct((-col(bound_column)).alias("seconds"), "activity")

    thresholds = bounds.groupBy(*_BUCKET_KEY).agg(F.min(sort_key("least")).alias("bar"))
    candidates = join_aggregated(bounds, thresholds, _BUCKET_KEY).where(
        sort_key("most") <= col("bar")
    )
    return scratch.stage(
        candidates.select(*_BUCKET_KEY, "activity", col("activity").alias("contender"))
    )


def _overlap_breakpoints() -> Column:
    """Express a span's overlap as a piecewise linear function of a slot's offset from `first`.

    The function is a trapezoid, encoded as the sum of four ramps, each with a `slope` that applies
    from offset `at` (in seconds) onward.
    """
    offset = (col("ts_utc") - col("first")).cast("decimal(20,6)")
    rise_start = ceil(offset).cast("long") - SLOT_SECONDS
    fall_end = floor(offset).cast("long") + seconds_between(
        col("ts_utc"), col("span_end")
    )
    max_overlap = least(
        "seconds", lit(SLOT_SECONDS), shiftright(fall_end - rise_start, 1)
    )
    ramps = (
        (rise_start, 1),
        (rise_start + max_overlap, -1),
        (fall_end - max_overlap, -1),
        (fall_end, 1),
    )
    return array(
        *(struct(at.alias("at"), lit(slope).alias("slope")) for at, slope in ramps)
    )


def _time_at_whole_seconds(overlaps: DataFrame, buckets: DataFrame) -> DataFrame:
    """Compute tracked `seconds` per activity for a slot starting exactly on each whole `second`.

    Ramps with the same start offset are pre-aggregated, so each second joins only a few hundred.
    """
    ramps = (
        overlaps.select(
            *_BUCKET_KEY, "last", "activity", inline(_overlap_breakpoints())
        )
        .where(col("at") <= seconds_between(col("first"), col("last")))
        .groupBy(*_BUCKET_KEY, "activity", greatest("at", lit(0)).alias("since"))
        .agg(
            F.sum("slope").alias("slope"),
            F.sum(-col("slope") * col("at")).alias("at_first"),
        )
    )
    offset = col("offset")
    return (
        buckets.select(*_BUCKET_KEY, explode("offsets").alias("offset"))
        .withColumn("second", to_ordinal_seconds(col("first")) + offset)
        .join(ramps, _BUCKET_KEY)
        .where(offset >= col("since"))
        .groupBy(*_SECOND_KEY, "activity")
        .agg(F.sum(col("at_first") + col("slope") * offset).alias("seconds"))
    )


def _subsecond_deltas(overlaps: DataFrame) -> DataFrame:
    """Return the start times within `uneven` seconds where a span's overlap changes by one second.

    When a slot's start reaches the span's fractional second, the overlap gains a second if the span
    crosses the slot's end. A microsecond later it loses one if the span crosses the slot's start.
    """
    origin = to_ordinal_seconds(col("first"))
    span_start = to_ordinal_seconds(col("ts_utc"))
    fraction = col("ts_utc") - from_ordinal_seconds(span_start)
    max_overlap = least("seconds", lit(SLOT_SECONDS))
    rise_start = span_start - origin - SLOT_SECONDS + 1
    fall_start = to_ordinal_seconds(col("span_end")) - origin - max_overlap

    def build_deltas(ramp_start: Column, delay: Column, delta: int) -> Column:
        offsets = F.filter(
            "uneven",
            lambda offset: offset.between(ramp_start, ramp_start + max_overlap - 1),
        )
        return struct(
            offsets.alias("at"), delay.alias("delay"), lit(delta).alias("seconds")
        )

    next_microsecond = fraction + expr("INTERVAL 1 MICROSECOND")
    deltas = array(
        build_deltas(rise_start, fraction, 1),
        build_deltas(fall_start, next_microsecond, -1),
    )
    return (
        overlaps.where(size("uneven") > 0)
        .select(*_BUCKET_KEY, "activity", inline(deltas))
        .where(col("delay") > seconds(0))
        .withColumn("at", explode("at"))
        .withColumn("second", origin + col("at"))
        .withColumn("start_utc", from_ordinal_seconds(col("second")) + col("delay"))
        .select(*_SECOND_KEY, "activity", "start_utc", "seconds")
    )


def _time_in_buckets(
    spans: DataFrame, slots: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Compute seconds per slot and candidate activity, grouping all other activities under null."""
    overlaps = scratch.stage(_join_overlapping_buckets(spans, buckets))
    overlaps = overlaps.join(
        _candidate_activities(overlaps), [*_BUCKET_KEY, "activity"], "left"
    )
    overlaps = overlaps.withColumn("activity", col("contender"))

    base_totals = slots.join(_time_at_whole_seconds(overlaps, buckets), _SECOND_KEY)
    deltas = _subsecond_deltas(overlaps).groupBy(*_SECOND_KEY, "activity", "start_utc")
    running_window = Window.partitionBy(*_SECOND_KEY, "activity").orderBy("start_utc")
    return (
        union_by_name(base_totals, deltas.agg(F.sum("seconds").alias("step")))
        .withColumn(
            "seconds", col("seconds") + zeroifnull(F.sum("step").over(running_window))
        )
        .where(col("n_events").isNotNull())
        .select(*_SLOT_KEY, "activity", "seconds")
    )


def activity_during_events(events: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Return the event count, tracked time and top activity for each slot.

    A span counts in every slot that it overlaps, with the overlap truncated to whole seconds.
    """
    slots = events.groupBy(*_SLOT_KEY).agg(count("*").alias("n_events"))
    slots = scratch.stage(
        slots.withColumn("second", to_ordinal_seconds(col("start_utc")))
    )
    buckets = scratch.stage(_bucket_slots(slots))
    spans = span_rows(activity_log).distinct().withColumn("span_end", span_end())

    is_single_slot = col("first") == col("last")
    activity_seconds = (
        _join_overlapping_buckets(spans, buckets.where(is_single_slot))
        .groupBy("user_id", col("first").alias("start_utc"), "activity")
        .agg(F.sum(_overlap_seconds("first", col("bundle_end"))).alias("seconds"))
    )
    if not buckets.where(~is_single_slot).isEmpty():
        activity_seconds = activity_seconds.unionByName(
            _time_in_buckets(spans, slots, buckets.where(~is_single_slot))
        )

    return (
        union_by_name(activity_seconds.where(col("seconds") > 0), slots)
        .groupBy(*_SLOT_KEY)
        .agg(
            F.max("n_events").alias("n_events"),
            zeroifnull(F.sum("seconds")).alias("tracked_seconds"),
            top_activity().alias("top_activity"),
        )
    )

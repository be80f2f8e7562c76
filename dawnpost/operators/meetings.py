"""Meeting co-attendance: top partners, partner counts and connected groups of users.

A meeting is an event that appears in at least two distinct calendars. A public event belongs to a
single calendar, regardless of how many users subscribe to it.

Counting shared meetings with an attendee self-join is quadratic in meeting size, so only small
meetings are self-joined. Users who attend exactly the same large meetings are then merged into an
attendee group (a `circle`), which shrinks those meetings, and the process repeats in tiers. For
example, department meetings become small in the second tier and company-wide ones in the third.

Large meetings remain when attendance is too varied to merge. Finding the top partners has to
evaluate their circle pairs, but only for users whose ranking can still change. The join is split
into tiles across many tasks, and pairs are never materialised. Counting partners needs no pairs:
each meeting's attendees form a bitmap, and a user's partners are the union of those bitmaps.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from dawnpost import scratch
from dawnpost.operators.components import connected_components
from dawnpost.skew import join_aggregated, split_large_groups, top_per_key

MAX_SMALL_MEETING_SIZE = 32
# Approximate number of a meeting's circles along each side of a tile.
_TILE_SIZE = 128
# Bitmaps are stored in words of 2 ** 6 bits, one bit per user.
_WORD_BITS = 6


@dataclass(frozen=True)
class _Tier:
    """Meetings with at most `limit` circles, where each circle is identified by its lowest user ID.

    `members` maps `user_id` to `circle`, or is None if every user is their own circle. `seats`
    holds the (`event_id`, `circle`) attendance rows of these meetings. If larger meetings exist,
    `merged` maps their circles to next-tier (`wider`) circles, and `larger` holds their attendance
    rows in terms of those next-tier circles.
    """

    limit: int
    members: DataFrame | None
    seats: DataFrame
    merged: DataFrame | None = None
    larger: DataFrame | None = None


def attendance(calendar_events: DataFrame) -> DataFrame:
    """Return one row per meeting (`event_id`) and attendee (`user_id`)."""
    # An event is in at least two calendars if its min and max calendar IDs differ.
    user_events = scratch.checkpoint(
        calendar_events.groupBy("event_id", "user_id").agg(
            F.min("calendar_id").alias("lowest"), F.max("calendar_id").alias("highest")
        )
    )
    events = user_events.groupBy("event_id").agg(
        (F.min("lowest") != F.max("highest")).alias("is_meeting")
    )
    attendees = join_aggregated(
        user_events, events.where("is_meeting"), ["event_id"], "left_semi"
    )
    return scratch.stage(attendees.select("event_id", "user_id"))


def _merge_attendee_groups(seats: DataFrame) -> DataFrame:
    """Map each `circle` to the lowest circle ID (`wider`) with the same set of meetings."""
    # Compare 128-bit fingerprints because the set itself may be too large to collect.
    hash_parts = (bit_xor(xxhash64(lit(salt), "event_id")) for salt in (0, 1))
    fingerprints = seats.groupBy("circle").agg(struct(*hash_parts).alias("meetings"))
    representatives = fingerprints.groupBy("meetings").agg(
        F.min("circle").alias("wider")
    )
    return scratch.stage(
        join_aggregated(fingerprints, representatives, ["meetings"]).drop("meetings")
    )


def _tiers(attendees: DataFrame, limit: int) -> list[_Tier]:
    tiers, members = [], None
    seats = attendees.withColumnRenamed("user_id", "circle")
    while True:
        small_meetings, large_meetings = split_large_groups(seats, ["event_id"], limit)
        if large_meetings is None:
            return [*tiers, _Tier(limit, members, small_meetings)]

        circle_mapping = _merge_attendee_groups(large_meetings)
        representatives = circle_mapping.where(col("circle") == col("wider"))
        seats = scratch.stage(
            large_meetings.join(representatives, "circle", "left_semi")
        )
        tiers.append(_Tier(limit, members, small_meetings, circle_mapping, seats))
        if members is None:
            members = circle_mapping.withColumnRenamed("circle", "user_id")
        else:
            members = members.join(circle_mapping, "circle")
        members = scratch.stage(members.select("user_id", col("wider").alias("circle")))
        # Raise the limit to guarantee progress when attendance is too varied to merge.
        min_meeting_size = (
            seats.groupBy("event_id").count().agg(F.min("count")).first()[0]
        )
        limit = 2 * max(limit, min_meeting_size)


def _in_tiles(
    seats: DataFrame, others: DataFrame, by: Column, most_seats: int, most_others: int
) -> DataFrame:
    """Pair each `circle` with each `other` of the same `event_id` using a tiled join.

    `most_seats` and `most_others` are the maximum row counts per meeting on each side. Circles are
    hashed into `row` buckets and `others` into `column` buckets on the key `by`; a tile is one
    (`row`, `column`) pair. Only arrays are shuffled to a tile, and later aggregations by row and
    column need no further shuffle. Repartitioning is skipped if meetings fit in a single tile.
    """
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_columns = (
        math.ceil(max_size / _TILE_SIZE) for max_size in (most_seats, most_others)
    )
    is_tiled = n_rows * n_columns > 1
    n_rows = max(n_rows, 4 * n_partitions // n_columns) if is_tiled else 1

    def collect_buckets(
        df: DataFrame, value_col: str, key: Column, bucket_col: str, n_buckets: int
    ) -> DataFrame:
        grouped = df.groupBy(
            "event_id", pmod(xxhash64(key), lit(n_buckets)).alias(bucket_col)
        )
        return grouped.agg(collect_list(value_col).alias(value_col))

    tiles = collect_buckets(seats, "circle", col("circle"), "row", n_rows).join(
        collect_buckets(others, "other", by, "column", n_columns), "event_id"
    )
    if is_tiled:
        # An explicit count stops Spark from coalescing these partitions due to their small input.
        tiles = tiles.repartition(n_partitions, "row", "column")
    return tiles.withColumn("circle", explode("circle")).withColumn(
        "other", explode("other")
    )


def tiled_pairs(
    seats: DataFrame, max_meeting_size: int, left_seats: DataFrame | None = None
) -> DataFrame:
    """Count the meetings (`n_meetings`) each `circle` shares with each `other`, including itself.

    Assumes at most `max_meeting_size` circles per meeting. `left_seats` optionally restricts the
    left side of the join.
    """
    others = seats.withColumnRenamed("circle", "other")
    pairs = _in_tiles(
        seats if left_seats is None else left_seats,
        others,
        col("other"),
        max_meeting_size,
        max_meeting_size,
    )
    pair_counts = pairs.groupBy("row", "column", "circle", "other").count()
    return pair_counts.select("circle", "other", col("count").alias("n_meetings"))


def _tier_pairs(tier: _Tier, active_circles: DataFrame | None) -> DataFrame:
    """Return a tier's pairs for `active_circles`, with `n_meetings` over this and later tiers."""
    seats, struct_cols = tier.seats, ["circle"]
    if tier.larger is not None:
        larger_counts = _larger_meeting_counts(tier).select(
            "circle", struct("count", col("wider").alias("id")).alias("wider")
        )
        seats = seats.join(larger_counts, "circle", "left")
        struct_cols = [*struct_cols, "wider"]

    left_seats = (
        seats
        if active_circles is None
        else seats.join(active_circles, "circle", "left_semi")
    )
    projection = col("event_id"), struct(*struct_cols).alias("circle")
    pairs = tiled_pairs(
        seats.select(*projection), tier.limit, left_seats.select(*projection)
    )
    return _add_shared_larger_meetings(pairs, tier.larger).select(
        "circle.circle",
        col("other.circle").alias("other"),
        (col("n_meetings") + col("n_larger")).alias("n_meetings"),
    )


def _larger_meeting_counts(tier: _Tier) -> DataFrame:
    """Return each `circle` that has larger meetings, with their `count` and its `wider` circle."""
    meeting_counts = tier.larger.groupBy(col("circle").alias("wider")).count()
    return join_aggregated(tier.merged, meeting_counts, ["wider"])


def _add_shared_larger_meetings(
    pairs: DataFrame, larger_meetings: DataFrame | None
) -> DataFrame:
    """Count each pair's shared larger meetings, probing from the circle that has fewer of them."""
    if larger_meetings is None:
        return pairs.withColumn("n_larger", lit(0))
    ids_by_count = sort_array(array("circle.wider", "other.wider"))["id"]
    pair_key = ["quiet", "busy"]
    pairs = pairs.withColumns({"quiet": ids_by_count[0], "busy": ids_by_count[1]})
    shared_counts = (
        pairs.select(*pair_key)
        .distinct()
        .join(larger_meetings.withColumnRenamed("circle", "quiet"), "quiet")
        .join(
            larger_meetings.withColumnRenamed("circle", "busy"),
            ["busy", "event_id"],
            "left_semi",
        )
        .groupBy(*pair_key)
        .agg(F.count("*").alias("n_larger"))
    )
    return join_aggregated(pairs, shared_counts, pair_key, "left").fillna(
        0, ["n_larger"]
    )


def meeting_partners(
    attendees: DataFrame, count: int = 5, small_meeting: int = MAX_SMALL_MEETING_SIZE
) -> DataFrame:
    """Return each user's top `count` partners by shared meetings, breaking ties by lowest ID.

    A pair's count is exact in the first tier that links it and an undercount in later tiers. Every
    top partner therefore ranks among that tier's best, and the maximum across tiers is exact.
    A user skips a tier if their last-ranked partner's count exceeds their remaining meetings.
    """
    rank_order = [desc("n_meetings"), "partner_id"]

    def find_candidates(tier: _Tier, active_circles: DataFrame | None) -> DataFrame:
        # Take one extra, because a user may appear among their own circle's top partners.
        top_pairs = top_per_key(
            _tier_pairs(tier, active_circles),
            ["circle"],
            [rank_order[0], "other"],
            count + 1,
        )
        top_pairs = top_pairs.drop("pos")
        if tier.members is None:
            return top_pairs.toDF("user_id", "partner_id", "n_meetings")
        first_members = top_per_key(
            tier.members, ["circle"], ["user_id"], count + 1
        ).drop("pos")
        circle_partners = join_aggregated(
            top_pairs, first_members.toDF("partner_id", "other"), ["other"]
        )
        top_partners = top_per_key(circle_partners, ["circle"], rank_order, count + 1)
        return join_aggregated(tier.members, top_partners, ["circle"]).select(
            "user_id", "partner_id", "n_meetings"
        )

    def rank_partners(candidates: DataFrame) -> DataFrame:
        partners = (
            candidates.where(col("user_id") != col("partner_id"))
            .groupBy("user_id", "partner_id")
            .agg(F.max("n_meetings").alias("n_meetings"))
        )
        return top_per_key(partners, ["user_id"], rank_order, count)

    tiers = _tiers(attendees, small_meeting)
    top_partners = rank_partners(find_candidates(tiers[0], None))
    for previous_tier, tier in pairwise(tiers):
        top_partners = scratch.stage(top_partners)
        user_thresholds = tier.members.join(
            top_partners.where(col("pos") == count), "user_id", "left"
        )
        circle_thresholds = user_thresholds.groupBy("circle").agg(
            F.min(zeroifnull("n_meetings")).alias("bar")
        )
        circle_bounds = circle_thresholds.join(
            previous_tier.larger.groupBy("circle").count(), "circle"
        )
        active_circles = scratch.stage(
            circle_bounds.where(col("count") >= col("bar")).select("circle")
        )
        top_partners = rank_partners(
            top_partners.drop("pos").unionByName(find_candidates(tier, active_circles))
        )
    return top_partners.select("user_id", "pos", "partner_id", "n_meetings")


def _attendee_bitmaps(attendees: DataFrame) -> DataFrame:
    """Encode each meeting's attendees as a sparse bitmap: the `bits` of each non-zero `word`.

    Users are indexed in order of their largest meeting, so a large meeting occupies few words.
    """
    with_sizes = join_aggregated(
        attendees, attendees.groupBy("event_id").count(), ["event_id"]
    )
    users = with_sizes.groupBy("user_id").agg(
        F.max(struct("count", "event_id")).alias("largest")
    )
    indexed_users = users.orderBy("largest", "user_id").withColumn(
        "n", monotonically_increasing_id()
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("n") % (1 << _WORD_BITS))
    return scratch.stage(
        attendees.join(scratch.stage(indexed_users.drop("largest")), "user_id")
        .groupBy("event_id", shiftright("n", _WORD_BITS).alias("word"))
        .agg(bit_or(bit).alias("bits"))
    )


def _partner_bitmaps(tier: _Tier, bitmaps: DataFrame) -> DataFrame:
    """Union the attendee bitmaps of a tier's meetings for each `circle` that attends them."""
    tier_bitmaps = bitmaps.join(
        tier.seats.select("event_id").distinct(), "event_id", "left_semi"
    )
    max_words = tier.limit
    if tier.members is not None:
        max_words = (
            tier_bitmaps.groupBy("event_id").count().agg(F.max("count")).first()[0]
        )
    words = tier_bitmaps.select("event_id", struct("word", "bits").alias("other"))
    return (
        _in_tiles(tier.seats, words, col("other.word"), tier.limit, max_words)
        .groupBy("row", "column", "circle", "other.word")
        .agg(bit_or("other.bits").alias("bits"))
        .drop("row", "column")
    )


def partner_counts(
    attendees: DataFrame, small_meeting: int = MAX_SMALL_MEETING_SIZE
) -> DataFrame:
    """Count each attendee's distinct partners. A pair is counted in the last tier that links it."""
    tiers = _tiers(attendees, small_meeting)
    bitmaps = _attendee_bitmaps(attendees)
    bitmaps_by_tier = [_partner_bitmaps(tier, bitmaps) for tier in tiers]

    def count_partners_last_seen_in(tier_index: int) -> DataFrame:
        remaining = bitmaps_by_tier[tier_index].withColumn("wider", col("circle"))
        for tier, next_bitmaps in zip(
            tiers[tier_index:], bitmaps_by_tier[tier_index + 1 :]
        ):
            with_next_circle = remaining.join(
                tier.merged.toDF("wider", "next"), "wider", "left"
            )
            next_partners = next_bitmaps.toDF("next", "word", "known")
            bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("known")))
            remaining = join_aggregated(
                with_next_circle, next_partners, ["next", "word"], "left"
            ).select("circle", "word", bits.alias("bits"), col("next").alias("wider"))
        circle_counts = remaining.groupBy("circle").agg(
            F.sum(bit_count("bits")).alias("count")
        )
        if tiers[tier_index].members is None:
            return circle_counts.withColumnRenamed("circle", "user_id")
        return join_aggregated(
            tiers[tier_index].members, circle_counts, ["circle"]
        ).select("user_id", "count")

    tier_counts = reduce(
        DataFrame.unionByName, map(count_partners_last_seen_in, range(len(tiers)))
    )
    return tier_counts.groupBy("user_id").agg((F.sum("count") - 1).alias("n_partners"))


def meeting_groups(
    attendees: DataFrame, small_meeting: int = MAX_SMALL_MEETING_SIZE
) -> DataFrame:
    """Group users into the connected components of the co-attendance graph.

    A group is identified by its lowest user ID. One edge from each attendee to a single
    representative is enough to connect a meeting.
    """
    representatives = attendees.groupBy("event_id").agg(
        F.min("user_id").alias("neighbour")
    )
    edges = join_aggregated(
        attendees.withColumnRenamed("user_id", "node"), representatives, ["event_id"]
    )
    components = connected_components(edges.select("node", "neighbour"))
    members = scratch.stage(components.withColumnRenamed("node", "user_id"))
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    members_with_counts = members.join(
        partner_counts(attendees, small_meeting), "user_id"
    )
    return join_aggregated(members_with_counts, groups, ["component"]).select(
        "user_id", "group_id", "group_size", "n_partners"
    )

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from dawnpost.operators import meetings as meetings_module
from dawnpost.operators.components import connected_components
from dawnpost.operators.meetings import meeting_partners, partner_counts, tiled_pairs
from tests.support import collect_sorted_rows, staged_frames


def create_attendance_df(spark, meetings):
    rows = [(f"m{n}", user) for n, users in enumerate(meetings) for user in users]
    return spark.createDataFrame(rows, "event_id string, user_id long")


def make_half_attended_meetings(n_users):
    sample = random.Random(n_users).sample
    return [sample(range(n_users), n_users // 2) for _ in range(20)]


def make_nested_meetings():
    sample = random.Random(5).sample
    company = range(200)
    divisions = [range(100), range(90, 200)]
    departments = [range(n, n + 10) for n in range(0, 200, 10)]
    ad_hoc = [sample(range(230), size) for size in [1, 2, 3, 4] * 15 + [9, 12, 30, 60]]
    return [company, company, *divisions, *departments, *ad_hoc]


def make_team_meetings(meetings_per_team):
    """Build recurring meetings for teams of six, plus three large cross-team meetings."""
    return [
        *[range(n, n + 6) for n in range(0, 120, 6)] * meetings_per_team,
        *make_half_attended_meetings(120)[:3],
    ]


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows produced by each tier's tiled join."""
    original_in_tiles = meetings_module._in_tiles
    counts = []

    def record_row_count(*args):
        counts.append((df := original_in_tiles(*args)).count())
        return df

    monkeypatch.setattr(meetings_module, "_in_tiles", record_row_count)
    return counts


@pytest.mark.parametrize(
    "meetings",
    [
        make_nested_meetings(),
        [*make_half_attended_meetings(320), [1, 2], [3, 999]],
        [*make_team_meetings(3), range(6)],
    ],
)
def test_tiered_results_match_brute_force(spark, meetings):
    pair_counts = defaultdict(Counter)
    for users in meetings:
        for user, partner in permutations(users, 2):
            pair_counts[user][partner] += 1
    expected_top_partners = [
        (user, pos, partner, counts[partner])
        for user, counts in pair_counts.items()
        for pos, partner in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:5], 1
        )
    ]

    attendance_df = create_attendance_df(spark, meetings)
    assert collect_sorted_rows(
        meeting_partners(attendance_df, small_meeting=4)
    ) == sorted(expected_top_partners)
    actual_counts = dict(
        partner_counts(attendance_df, small_meeting=4).where("n_partners > 0").collect()
    )
    assert actual_counts == {user: len(counts) for user, counts in pair_counts.items()}


def test_irregular_attendance_does_not_materialize_pairs(spark):
    attendance_df = create_attendance_df(spark, make_half_attended_meetings(1000))
    with staged_frames() as staged_dfs:
        meeting_partners(attendance_df)
    assert sum(df.count() for df in staged_dfs) < 2 * attendance_df.count()


def test_skips_pairing_large_meetings_once_top_partners_are_final(spark, tiled_rows):
    partners_df = meeting_partners(create_attendance_df(spark, make_team_meetings(4)))
    assert all(
        user // 6 == partner // 6 for user, _, partner, _ in partners_df.collect()
    )
    assert tiled_rows == [80 * 6 * 6, 0]


def test_partner_counts_uses_bitmaps_instead_of_pairs(spark, tiled_rows):
    sparse_id_meetings = [
        [user * 10**15 for user in users] for users in make_half_attended_meetings(1000)
    ]
    counts = dict(
        partner_counts(create_attendance_df(spark, sparse_id_meetings)).collect()
    )
    assert (
        counts[0]
        == len(set().union(*(users for users in sparse_id_meetings if 0 in users))) - 1
    )
    assert sum(tiled_rows) < 20 * 500**2 / 25


def test_large_meeting_pairs_are_distributed_across_partitions(spark):
    attendance_df = create_attendance_df(spark, [range(1000)]).withColumnRenamed(
        "user_id", "circle"
    )
    partition_sizes = dict(
        tiled_pairs(attendance_df, 1000).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 1000**2 > 3 * max(partition_sizes.values())


def test_handles_meeting_too_large_for_self_join(spark):
    n_users = 60_000
    attendance_df = create_attendance_df(spark, [range(n_users), [500, 59_999]])
    partners_df = meeting_partners(attendance_df).where("user_id IN (2, 500)")
    assert collect_sorted_rows(partners_df, "user_id", "partner_id", "n_meetings") == [
        *[(2, partner, 1) for partner in (0, 1, 3, 4, 5)],
        *[(500, partner, 1) for partner in range(4)],
        (500, 59_999, 2),
    ]
    assert collect_sorted_rows(
        partner_counts(attendance_df).select("n_partners").distinct()
    ) == [(n_users - 1,)]


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(-1, -n) for n in range(2, 50)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (999, 999)], "node long, neighbour long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(-49, 0)),
        set(range(601)),
    ]

"""Test skewed start times and dense calendars against brute-force pairwise comparison."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from dawnpost.operators.retyped import near_duplicate_events
from dawnpost.operators.slots import activity_during_events
from tests.support import create_input_df, collect_sorted_rows, staged_frames

NOON = datetime(2024, 3, 10, 12)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def test_near_duplicates_with_skewed_start_time_match_brute_force(spark):
    rng = random.Random(4)
    template = "weekly team sync meeting room floor".split()
    titles = [set(rng.sample("abcdefghijkl", rng.randint(1, 10))) for _ in range(300)]
    titles += [{*template, f"r{n % 7}", f"f{n % 11}"} for n in range(120)]
    titles += [{*template[: 2 + n % 4], f"only{n}"} for n in range(80)]
    vocabulary = [f"w{n}" for n in range(40)]
    titles += [set(rng.sample(vocabulary, 8)) for _ in range(200)]
    titles += [
        set(rng.sample(vocabulary[:28], rng.randint(10, 28))) for _ in range(100)
    ]
    rng.shuffle(titles)

    expected = []
    for n, title in enumerate(titles):
        similarities = [len(title & other) / len(title | other) for other in titles[:n]]
        if (max_similarity := max(similarities, default=0)) >= 0.6:
            expected.append(
                (f"{n:03}", f"{similarities.index(max_similarity):03}", max_similarity)
            )

    events = spark.createDataFrame(
        [
            (1, "c", f"{n:03}", 0, NOON, " ".join(title))
            for n, title in enumerate(titles)
        ],
        "user_id long, calendar_id string, event_id string, source_pos long, "
        "start_utc timestamp_ntz, summary string",
    )
    result = near_duplicate_events(events, short_list=2)
    assert (
        collect_sorted_rows(result, "event_id", "match_event_id", "similarity")
        == expected
    )


@pytest.mark.parametrize("fractions", [[0, 0, 250_000, 999_999], range(1_000_000)])
def test_tracked_time_in_dense_calendar_matches_brute_force(spark, fractions):
    rng = random.Random(6)

    def random_timestamp(max_offset):
        return NOON + timedelta(
            0, rng.randint(-max_offset, max_offset), rng.choice(fractions)
        )

    starts = Counter(random_timestamp(2000) for _ in range(500))
    durations = [1, 2, 30, 30, 400, 3599, 3600, 3601, 9000]
    spans = {
        (random_timestamp(7000), f"a{rng.randrange(60)}", rng.choice(durations))
        for _ in range(200)
    }
    spans.add((NOON - timedelta(days=900), "for years", 900 * 86_400 + 77))

    expected = []
    for start, n_events in sorted(starts.items()):
        seconds = Counter()
        for span_start, activity, duration in spans:
            overlap = min(span_start + duration * SECOND, start + HOUR) - max(
                span_start, start
            )
            seconds[activity] += max(overlap // SECOND, 0)
        top_activity = min(
            +seconds, key=lambda activity: (-seconds[activity], activity), default=None
        )
        expected.append((1, start, n_events, seconds.total(), top_activity))

    events = spark.createDataFrame(
        [(1, start) for start in starts.elements()],
        "user_id long, start_utc timestamp_ntz",
    )
    log = create_input_df(
        spark, "activity_log", [(1, *span, NOON) for span in spans] * 2
    )
    with staged_frames() as staged_dfs:
        assert collect_sorted_rows(activity_during_events(events, log)) == expected
    assert max(df.count() for df in staged_dfs) < 14 * len(spans)
    assert len({row[-1] for row in expected}) > 1

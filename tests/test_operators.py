"""Tests comparing the generic operators with brute-force implementations on random data with a hot key."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from milepost.operators.frames import count_per_second, frames_spanning, trailing_frames
from milepost.operators.graphs import with_components, with_roots
from milepost.operators.ordered import (
    split_and_deduplicate,
    distinct_with_previous,
    lag_column,
    split_large_groups,
    with_previous,
    with_running_aggregates,
)
from milepost.operators.percentiles import summarize_distribution
from milepost.operators.proximity import with_neighbours
from milepost.operators.search import with_rank
from milepost.operators.sessions import sessionize
from milepost.operators.timeline import aggregate_as_of, aggregate_within_periods
from tests.support import INT_MAX, INT_MIN, assert_rows, make_df


@pytest.fixture
def rng():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice([0, 0, 0, 0, 1, 2, rng.randrange(3, 60)])


def group_by_key(rows):
    """Group rows by their first field, mapping each key to a sorted list of tuples of the remaining fields."""
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("gap_s", [0, 7, INT_MAX])
def test_sessionize_matches_brute_force(spark, rng, gap_s):
    starts = [(random_skewed_key(rng), rng.randrange(-900, 900)) for _ in range(400)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 0, 3, 40])) for key, start in starts
    ]
    intervals += [(0, INT_MIN, INT_MIN), (0, INT_MAX, INT_MAX), *intervals[:20]]
    expected = []
    for key, group in group_by_key(intervals).items():
        for index, (time1, time2) in enumerate(group):
            if index == 0 or time1 - expected[-1][2] > gap_s:
                expected.append([key, time1, time2, 0])
            expected[-1][2:] = max(expected[-1][2], time2), expected[-1][3] + 1
    df = make_df(spark, intervals, "key int, time1 int, time2 int").withColumn(
        "n", F.lit(1)
    )
    assert_rows(sessionize(df, ["key"], gap_s, {"n": F.sum}), expected)


@pytest.mark.parametrize(("length", "span_s"), [(2, 300), (4, 600), (6, 7500)])
def test_window_frames_match_brute_force(spark, rng, length, span_s):
    rows = [(random_skewed_key(rng), 300 * rng.randrange(-60, 60)) for _ in range(500)]
    rows += [(0, 0)] * 25_000 + [(99, 1500 * step) for step in range(8)]
    expected_frames = [
        (key, min(index + 1, length), times[max(0, index + 1 - length)][0], time_s)
        for key, times in group_by_key(rows).items()
        for index, (time_s,) in enumerate(times)
    ]
    expected_spanning = [
        (key, first, last)
        for key, size, first, last in expected_frames
        if size == length and last - first == span_s
    ]
    counts_df = count_per_second(make_df(spark, rows, "key int, time_s int"), ["key"])
    assert expected_spanning
    assert_rows(frames_spanning(counts_df, ["key"], length, span_s), expected_spanning)
    assert_rows(trailing_frames(counts_df, ["key"], length), expected_frames)


@pytest.mark.parametrize(("size", "copies"), [(100, 5), (3000, 0), (1500, 1500)])
def test_windows_over_split_groups_match_brute_force(spark, rng, size, copies):
    distinct_rows = [
        (
            random_skewed_key(rng),
            rng.choice([0, rng.randrange(-99, 99)]),
            n,
            rng.randrange(99),
        )
        for n in range(size)
    ]
    df = make_df(
        spark,
        distinct_rows + distinct_rows[:50] + distinct_rows[:1] * copies,
        "key int, time_s int, id bigint, value int",
    )
    keys, order_by = ["key"], ["time_s", "id"]
    split_df = split_and_deduplicate(df, keys, order_by)
    assert split_df.select("piece").distinct().count() > 2

    expected_lags, expected_sums = [], []
    for group in group_by_key(distinct_rows).values():
        values = [value for *_, value in group]
        for index, (_, row_id, _) in enumerate(group):
            expected_lags.append(
                (
                    row_id,
                    *(
                        values[index - offset] if index >= offset else None
                        for offset in (1, 25)
                    ),
                )
            )
            expected_sums.append((row_id, sum(values[: index + 1])))
    for lag_fn, input_df in (with_previous, split_df), (distinct_with_previous, df):
        lagged_df = lag_fn(input_df, keys, order_by, ["value"], depth=25)
        assert_rows(
            lagged_df.select("id", lag_column("value"), lag_column("value", 25)),
            expected_lags,
        )
    assert_rows(
        with_running_aggregates(split_df, keys, order_by, {"value": F.sum}).select(
            "id", "value"
        ),
        expected_sums,
    )


def test_duplicates_at_split_boundary_count_toward_lag_offset(spark):
    df = make_df(
        spark,
        [(time_s,) for time_s in range(30) for _ in range(300 if time_s == 7 else 20)],
        "time_s int",
    )
    lagged_df = with_previous(
        split_large_groups(df, [], ["time_s"]), [], ["time_s"], ["time_s"], depth=2
    )
    times = sorted(row.time_s for row in df.collect())
    assert_rows(
        lagged_df.select("time_s", lag_column("time_s", 2)),
        zip(times, [None, None, *times]),
    )


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_rank_counts_elements_less_than_or_equal_to_value(spark, size):
    evens = F.lit(list(range(0, 2 * size, 2))).cast("array<long>")
    ranked_df = with_rank(spark.range(-1, 17), "rank", evens, F.col("id"), size)
    assert_rows(
        ranked_df, [(value, min(size, value // 2 + 1)) for value in range(-1, 17)]
    )


def test_period_and_as_of_aggregates_match_brute_force(spark, rng):
    events = [
        (random_skewed_key(rng), 100 * rng.randrange(-99, 99), rng.randrange(99))
        for _ in range(500)
    ]
    starts = [
        (random_skewed_key(rng), 100 * rng.randrange(-110, 110)) for _ in range(200)
    ] + [(None, 0)]
    periods = [
        (key, first_s, first_s + rng.choice([0, 100, 5000])) for key, first_s in starts
    ] * 2

    def sum_events(key, first_s, last_s):
        values = [
            value
            for event_key, time_s, value in events
            if event_key == key and first_s <= time_s <= last_s
        ]
        return sum(values) if values else None

    periods_df = make_df(spark, periods, "key int, first_s int, last_s int")
    events_df = make_df(
        spark, [*events, (None, 0, 1)], "key bigint, time_s int, value int"
    )
    period_sums_df = aggregate_within_periods(
        periods_df, events_df, ["key"], {"value": F.sum}
    )
    assert_rows(period_sums_df, [(*period, sum_events(*period)) for period in periods])
    as_of_df = aggregate_as_of(
        periods_df, events_df, ["key"], {"then": F.col("last_s")}, {"value": F.sum}
    )
    expected = [
        (key, last_s, sum_events(key, INT_MIN, last_s)) for key, _, last_s in periods
    ]
    assert_rows(as_of_df.select("key", "last_s", "then.value"), expected)


def test_nearest_neighbours_match_brute_force(spark, rng):
    def random_point():
        return rng.randrange(2), 50 * rng.randrange(-10, 10), 5 * rng.randrange(-30, 30)

    points = [random_point() for _ in range(400)]
    candidate_points = [random_point() for _ in range(300)]
    candidates = [
        (*point, point[1] + rng.choice([0, 50, 400]), label)
        for label, point in enumerate(candidate_points)
    ]

    def find_nearest(key, time_s, pos, side):
        matches = [
            (abs(other_pos - pos), label)
            for other_key, first_s, other_pos, last_s, label in candidates
            if other_key == key
            and first_s <= time_s <= last_s
            and (other_pos > pos) - (other_pos < pos) == side
            and abs(other_pos - pos) <= 20
        ]
        return min(matches, default=None)

    result = with_neighbours(
        make_df(spark, points, "key int, time_s int, pos int"),
        make_df(
            spark, candidates, "key int, first_s int, pos int, last_s int, label int"
        ),
        ["key"],
        reach_m=20,
    )
    assert_rows(
        result,
        [
            (*point, *(find_nearest(*point, side) for side in (-1, 0, 1)))
            for point in points
        ],
    )


def test_distribution_summary_has_exact_percentiles(spark):
    df = make_df(
        spark,
        [(1, value) for value in range(1, 21)] + [(None, 5), (None, -5)],
        "key int, value int",
    )
    result = summarize_distribution(
        df, ["key"], F.col("value"), {"p50": 0.5, "p95": 0.95, "p951": 0.951}
    )
    assert_rows(result, [(1, 20, 10.5, 20, 10, 19, 20), (None, 2, 0.0, 5, -5, 5, 5)])


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
class TestGraphs:
    def test_connected_components_match_brute_force(self, spark, rng, edges_per_task):
        shuffled_nodes = rng.sample(range(300), 300)
        edges = list(zip(shuffled_nodes, shuffled_nodes[1:])) + [
            (300, spoke) for spoke in range(300, 500)
        ]
        edges += [
            (rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)
        ]
        expected = {node: frozenset([node]) for node in range(900)}
        for src, dst in edges:
            merged = expected[src] | expected[dst]
            expected.update(dict.fromkeys(merged, merged))

        edges_df = make_df(
            spark, [*edges, *edges[:9], (1, None)], "src bigint, dst bigint"
        )
        labelled_df = with_components(
            spark.range(900).toDF("node"), edges_df, edges_per_task
        )
        components = (
            labelled_df.groupBy("component")
            .agg(F.collect_list("node").alias("nodes"))
            .collect()
        )
        assert sorted(sorted(row.nodes) for row in components) == sorted(
            map(sorted, set(expected.values()))
        )

    def test_roots_and_depths_match_brute_force(self, spark, rng, edges_per_task):
        nodes = rng.sample(range(500), 500)
        parents = dict(zip(nodes[1:40], nodes))
        parents |= {nodes[index]: rng.choice(nodes[:index]) for index in range(50, 500)}

        def find_root_and_depth(node):
            root, depth = (
                find_root_and_depth(parents[node]) if node in parents else (node, -1)
            )
            return root, depth + 1

        edges_df = make_df(spark, parents.items(), "node bigint, parent bigint")
        result = with_roots(spark.range(500).toDF("node"), edges_df, edges_per_task)
        assert_rows(result, [(node, *find_root_and_depth(node)) for node in nodes])

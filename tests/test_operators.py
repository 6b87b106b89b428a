"""Test the skew-tolerant operators against the naive implementations they replace."""

import statistics
from datetime import date
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators import sliced_window as sliced
from pitwall.operators.components import component_roots
from pitwall.operators.inversions import count_position_changes
from pitwall.operators.joins import join_as_of, null_safe_join, join_dimension
from pitwall.operators.picks import top_n_per_key
from pitwall.operators.quantiles import (
    cumulative_histogram,
    histogram_mean,
    histogram_median,
    histogram_percentile,
)
from pitwall.operators.runs import find_consecutive_runs
from tests.support.comparison import assert_same_rows, physical_plan, values
from tests.support.rows import timestamp_at, table
from tests.support.settings import LARGE_DATA_SETTINGS, settings


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one hot key, null keys, tied values and null values."""
    rng = Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice(keys), rng.choice([*range(12), None]), n, timestamp_at(n / 10**6))
        for n in range(600)
    ]
    return table(
        spark,
        "key string, value int, id bigint, instant timestamp",
        [*rows, ("alone", 3, 600, timestamp_at(0))],
    )


@pytest.mark.parametrize("order", [("value", "id"), ("instant", "value")])
def test_sliced_window_matches_native_window(lopsided, either_plan, order):
    window = Window.partitionBy("key").orderBy(*order)
    preceding_window, running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0, 10**6)
    )
    measures = {
        "position": (sliced.position(), F.row_number().over(window)),
        "running_sum": (sliced.running_sum("id"), F.sum("id").over(running_window)),
        "running_max": (
            sliced.running_max("value"),
            F.max("value").over(running_window),
        ),
        "min_before": (sliced.min_before("id"), F.min("id").over(preceding_window)),
        "max_before": (
            sliced.max_before("value"),
            F.max("value").over(preceding_window),
        ),
        "group_sum": (sliced.group_sum("value"), F.sum("value").over(full_window)),
        "group_min": (sliced.group_min("value"), F.min("value").over(full_window)),
        "group_max": (sliced.group_max("id"), F.max("id").over(full_window)),
    }
    actual = sliced.sliced_window(
        lopsided, ["key"], order, **{name: pair[0] for name, pair in measures.items()}
    )
    assert_same_rows(
        actual, lopsided.withColumns({name: pair[1] for name, pair in measures.items()})
    )


def test_ties_share_a_rank_across_slices(lopsided, either_plan):
    df = lopsided.dropna(subset=["value"])
    expected = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(sliced.sliced_rank(df, ["key"], "value", "id", "rank"), expected)


def test_sliced_window_distributes_hot_key_across_partitions(spark):
    hot_key_df = spark.range(20_000).withColumn("key", F.lit("hot"))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **shuffle_settings}):
        numbered = sliced.sliced_window(
            hot_key_df, ["key"], ["id"], position=sliced.position()
        )
        actual = (
            numbered.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert (actual.position == actual.id + 1).all()
    assert actual.task.value_counts().max() < 20_000 / 4


def test_position_changes_match_pairwise_comparison(spark, either_plan):
    rng = Random(2)
    group_sizes = {"one": 1, "word": 64, "over a word": 65, None: 300}
    rows = [
        (key, n, rng.randrange(40), rng.randrange(40))
        for key, size in group_sizes.items()
        for n in range(size)
    ]
    positions = table(spark, "key string, member int, old int, new int", rows)
    counts = (
        count_position_changes(positions, ["key"], "member", "old", "new")
        .groupBy("key", "member")
        .sum("passed", "passed_by")
    )

    def overtakes(row: tuple, other: tuple) -> bool:
        return row[0] == other[0] and row[2] > other[2] and row[3] < other[3]

    expected = {
        (*a[:2], sum(overtakes(a, b) for b in rows), sum(overtakes(b, a) for b in rows))
        for a in rows
    }
    assert set(map(tuple, counts.collect())) == expected


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    chain = list(pairwise(Random(3).sample(range(200), 200)))
    star = [(1000, leaf) for leaf in range(900, 950)]
    edges = table(spark, "a int, b int", [*chain, *chain[:5], *star, (2000, 2000)])
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(901, 950), 1000], 900),
    }
    assert values(component_roots(edges), "node", "root") == sorted(expected.items())


def test_quantiles_are_exact(lopsided, either_plan):
    groups = {}
    for key, value in values(lopsided.dropna(subset=["value"]), "key", "value"):
        groups.setdefault(key, []).append(value)
    aggregations = (histogram_median(), histogram_percentile(95), histogram_mean())
    actual = (
        cumulative_histogram(lopsided, ["key"], "value")
        .groupBy("key")
        .agg(*aggregations)
    )
    assert {key: stats for key, *stats in actual.collect()} == {
        key: pytest.approx(
            [
                statistics.median(group),
                group[(len(group) * 95 - 1) // 100],
                statistics.mean(group),
            ]
        )
        for key, group in groups.items()
    }


def test_consecutive_runs_cover_exactly_the_input_values(spark):
    numbers = [-65, -64, -1, 0, 0, 1, 5, *range(60, 200), 2**63 - 1]
    runs = find_consecutive_runs(
        table(spark, "key int, n bigint", [(None, n) for n in numbers]), ["key"], "n"
    )
    covered = [
        n
        for first, last in values(runs, "run_first", "run_last")
        for n in range(first, last + 1)
    ]
    assert covered == sorted(set(numbers))


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "key int, a string", [(None, "x"), (1, "y")])
    right = table(spark, "key int, b string", [(None, "z")])
    assert values(null_safe_join(left, right, ["key"], "left"), "a", "b") == [
        ("x", "z"),
        ("y", None),
    ]


def test_as_of_join_matches_version_effective_on_date(spark):
    jan_1, jan_2, jan_3, jan_4 = (date(2026, 1, day) for day in (1, 2, 3, 4))
    history = table(
        spark,
        "key string, since date, team string",
        [("a", jan_2, "old"), ("a", jan_4, None)],
    )
    days = [None, jan_1, jan_2, jan_3, jan_3, jan_4]
    facts = table(
        spark, "key string, day date", [*(("a", day) for day in days), ("b", jan_3)]
    )
    joined = values(
        join_as_of(facts, history, ["key"], "day", "since"), "key", "day", "team"
    )
    assert [team for _, _, team in joined] == [
        None,
        None,
        "old",
        "old",
        "old",
        None,
        None,
    ]


def test_join_dimension_broadcasts_only_known_small_dimensions(spark, lopsided):
    dimension = table(spark, "key string, name string", [("hot", "Hot"), ("a", "A")])
    assert "Broadcast" in physical_plan(join_dimension(lopsided, dimension, ["key"]))
    with settings(spark, LARGE_DATA_SETTINGS):
        salted = join_dimension(lopsided, dimension, ["key"])
        assert "Broadcast" not in physical_plan(salted)
        assert_same_rows(salted, lopsided.join(dimension, "key", "left"))


def test_top_n_per_key_applies_limit_before_shuffle(lopsided):
    top_n = top_n_per_key(lopsided, ["key"], ["id"], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_n)
    assert values(top_n, "place") == [1] * 5 + [2] * 4

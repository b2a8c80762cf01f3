"""Tests that skew joins and temporal joins return the same rows as a standard join."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from firmlink.operators.incremental import IncrementalInput, incremental_join
from firmlink.operators.sizing import estimate_max_bytes
from firmlink.operators.skew import skew_join, build_bloom_filter, bloom_semi_join
from firmlink.operators.time_joins import time_proximity_join, interval_join
from tests.comparing import (
    assert_same_rows,
    create_df,
    get_query_plan,
    count_rows_per_partition,
)


def make_skewed_df(spark, value_col: str, num_rows: int, offset: int = 0):
    """Build a DataFrame where a third of the rows have key 0 and some have a null key."""
    key = expr(
        f"CASE WHEN id % 3 = 0 THEN 0 WHEN id % 17 > 0 THEN id % 50 + {offset} END"
    )
    return spark.range(num_rows).select(
        key.alias("key"), expr(f"id div 2 AS {value_col}")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(any_session, how):
    left = make_skewed_df(any_session, "a", 300)
    right = make_skewed_df(any_session, "b", 90, offset=20)
    assert_same_rows(skew_join(left, right, "key", how), left.join(right, "key", how))


def test_hot_key_on_both_sides_is_spread_across_partitions(cramped):
    session = cramped.newSession()
    for key, value in cramped.conf.getAll.items():
        if key.startswith(("spark.firmlink", "spark.sql.autoBroadcast")):
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = skew_join(
        make_skewed_df(session, "a", 900), make_skewed_df(session, "b", 900), "key"
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_small_input_with_high_fanout_is_repartitioned(spark):
    df = create_df(spark, [(0, i) for i in range(400)], "key int, a int").coalesce(1)
    assert (
        max(count_rows_per_partition(skew_join(df, df.toDF("key", "b"), "key")))
        <= 400**2 / 6
    )


def test_broadcasts_only_inputs_known_to_be_small(spark):
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in get_query_plan(
        skew_join(spark.range(10**10), small_df, "id")
    )
    assert estimate_max_bytes(
        small_df.select(explode(sequence(lit(0), "id")))
    ) == float("inf")


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_semi_join(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1_000
    assert filtered_df.count() < 10_000


def test_prebuilt_bloom_filter_false_positive_rate_is_below_one_percent(spark):
    filtered_df = build_bloom_filter(spark.range(0, 200_000, 10), ["id"])(
        spark.range(200_000)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.filter("id % 10 > 0").count() < 1_800


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_prefiltering_much_larger_side_preserves_matches(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    left = make_skewed_df(session, "a", 3_000)
    right = make_skewed_df(session, "b", 90, offset=20)
    assert_same_rows(skew_join(left, right, "key", how), left.join(right, "key", how))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="Join type"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def make_timestamps(count: int, seed: int) -> list[datetime]:
    """Generate timestamps around the Unix epoch, microseconds to years apart, including duplicates."""
    rng = random.Random(seed)
    steps = [
        timedelta(microseconds=1),
        timedelta(seconds=1),
        timedelta(hours=1),
        timedelta(days=400),
    ]
    return [
        datetime(1970, 1, 1) + rng.randint(-3, 3) * rng.choice(steps)
        for _ in range(count)
    ]


def test_interval_join(any_session):
    events = list(zip("xy" * 40, make_timestamps(80, 1)))
    intervals = [
        (key, *sorted(bounds))
        for key, *bounds in zip(
            "xyz" * 20, make_timestamps(60, 2), make_timestamps(60, 3)
        )
    ]
    intervals.append(("x", datetime(1970, 1, 1), None))
    result_df = interval_join(
        create_df(any_session, events, "key string, at timestamp_ntz"),
        create_df(
            any_session, intervals, "key string, start timestamp_ntz, end timestamp_ntz"
        ),
        "key",
        "at",
        "start",
        "end",
    )
    expected = [
        (key, event_time, start, end)
        for (key, event_time), (interval_key, start, end) in product(events, intervals)
        if key == interval_key and start <= event_time < (end or datetime.max)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(hours=2)])
def test_time_proximity_join(spark, gap):
    left, right = (list(zip("xy" * 30, make_timestamps(60, seed))) for seed in (4, 5))
    input_dfs = [
        create_df(spark, left, "key string, a timestamp_ntz"),
        create_df(spark, right, "key string, b timestamp_ntz"),
    ]
    same_key_pairs = [
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key
    ]
    expected = [(key, a, b) for key, a, b in same_key_pairs if abs(a - b) <= gap]
    assert_same_rows(time_proximity_join(*input_dfs, "key", "a", "b", gap), expected)


def test_incremental_join_returns_only_pairs_with_a_new_row(spark):
    def make_input(value_col: str) -> IncrementalInput:
        return IncrementalInput(
            *(
                create_df(spark, [(1, label)], f"key int, {value_col} string")
                for label in ("known", "new")
            )
        )

    result_df = incremental_join(
        lambda left, right: left.join(right, "key"), make_input("a"), make_input("b")
    )
    assert_same_rows(
        result_df, [(1, "new", "new"), (1, "new", "known"), (1, "known", "new")]
    )

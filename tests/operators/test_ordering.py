"""Tests for row numbering, top-N selection, deduplication and state change detection."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from firmlink.operators.dedup import keep_greatest, keep_smallest, sift_smallest
from firmlink.operators.ranking import top_n_rows, top_n_per_group, with_row_numbers
from firmlink.operators.timeline import detect_state_changes
from firmlink.sinks.scratch import materialize
from tests.comparing import assert_same_rows, create_df
from tests.made_up import MAY_TIMESTAMP


def test_row_numbers_preserve_order_across_empty_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=10).filter("id NOT BETWEEN 200 AND 599")
    expected_ids = [*range(200), *range(600, 1_000)]
    assert_same_rows(
        with_row_numbers(df, "number", start=5), enumerate(expected_ids, start=5)
    )


@pytest.mark.parametrize("count", [0, 1, 137, 500, 501])
def test_top_n_rows(spark, count):
    rows = [("é🌿ab"[i % 4], i) for i in range(500)]
    result_df = top_n_rows(
        create_df(spark, rows, "file string, place int").repartition(5),
        ["file", "place"],
        count,
    )
    assert_same_rows(result_df, sorted(rows)[:count])


@pytest.mark.parametrize("count", [2, 1_200])
def test_top_n_per_group(spark, count):
    df = spark.range(6_000).select((col("id") % 3).alias("group"), "id")
    expected = [(i % 3, i, i // 3 + 1) for i in range(3 * count)]
    assert_same_rows(top_n_per_group(df, ["group"], ["id"], count, "rank"), expected)


def test_dedup_orders_nulls_first_and_strings_by_code_point(spark):
    rows = [
        ("k", 1, "🌿"),
        ("k", 1, "\uffff"),
        ("k", None, "a"),
        ("k", None, "Z"),
        (None, None, None),
    ]
    df = create_df(spark, rows * 2, "key string, time int, text string").repartition(3)
    assert_same_rows(
        keep_smallest(df, ["key"], ["time", "text"]), [("k", None, "Z"), rows[-1]]
    )
    assert_same_rows(
        keep_greatest(df, ["key"], ["time", "text"]), [("k", 1, "🌿"), rows[-1]]
    )


@pytest.mark.parametrize(
    "key", ["id", "nullif(id % 1500, 7)", "if(id % 3 = 0, NULL, id)"]
)
def test_sift_smallest_matches_keep_smallest(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    columns = (
        f"string({key}) AS key",
        "nullif(id % 7, 3) AS time",
        "md5(string(id)) AS text",
    )
    df = materialize(session.range(2_000).selectExpr(*columns))
    assert_same_rows(
        *(
            dedup(df, ["key"], ["time", "key", "text"])
            for dedup in (sift_smallest, keep_smallest)
        )
    )


def test_detects_state_changes_for_hot_and_regular_keys(any_session):
    rng = random.Random(2)
    states = {"busy": "ab", "steady": "a" * 40 + "b", "rare": "ab"}
    keys = ["busy"] * 150 + ["steady"] * 200 + ["rare"] * 4
    rows = [
        (
            key,
            MAY_TIMESTAMP + timedelta(hours=rng.randrange(300)),
            rng.choice(states[key]),
        )
        for key in keys
    ]

    expected = []
    for key, observations in groupby(sorted(rows), lambda row: row[0]):
        timeline = list({time: state for _, time, state in observations}.items())
        consecutive_pairs = pairwise([(None, None), *timeline])
        changes = [
            (*current, previous[0])
            for previous, current in consecutive_pairs
            if previous[1] != current[1]
        ]
        end_times = [change[0] for change in changes[1:]] + [None]
        expected += [
            (key, *change, i + 1, end_times[i]) for i, change in enumerate(changes)
        ]

    observations = create_df(
        any_session,
        [*rows, ("rare", None, "z")],
        "key string, at timestamp_ntz, state string",
    )
    result_df = detect_state_changes(observations, "key", "at", ["state"])
    assert_same_rows(
        result_df.select(
            *observations.columns, "previous.at", "change_no", "next_change_at"
        ),
        expected,
    )

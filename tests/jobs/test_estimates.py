"""Test sketch estimates against exact counts, using tables large enough to force approximation."""

from collections import Counter, defaultdict

import pytest

from firmlink.defaults import LOAD_CUTOFF
from firmlink.functions.times import is_loaded_since
from firmlink.plans.models.staging import NAME
from firmlink.plans.sketches.estimates import (
    approx_frequent_titles,
    approx_load_cardinality,
    approx_name_overlap,
    estimate_monthly_cardinality,
    summarize_months,
)
from firmlink.sources.tables import read_table
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, stated
from tests.made_up import MAY_TIMESTAMP


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_load_cardinality(spark, tables):
    rows_by_month = defaultdict(list)
    for row in stated("flagged_web", tables).to_pylist():
        if row["is_kept"] and row["ingested_at"]:
            values = row["url_normalized"], row["host"], row["name_normalized"]
            rows_by_month[row["ingested_at"].date().replace(day=1)].append(values)
    actual = sorted(approx_load_cardinality(spark, tables).collect())
    assert [row[:2] for row in actual] == [
        (month, len(rows_by_month[month])) for month in sorted(rows_by_month)
    ]

    cumulative_rows = []
    for month, _, *estimates in actual:
        cumulative_rows += rows_by_month[month]
        exact_counts = [
            len(set(values))
            for rows in (rows_by_month[month], cumulative_rows)
            for values in zip(*rows)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.02)


def test_sketches_from_separate_loads_are_mergeable(spark, odd_tables):
    raw_df = read_table(spark, odd_tables, "web_companies")
    is_recent = is_loaded_since(MAY_TIMESTAMP)
    sketches_df = summarize_months(raw_df.filter(~is_recent)).union(
        summarize_months(raw_df.filter(is_recent))
    )
    assert_same_rows(
        estimate_monthly_cardinality(sketches_df),
        approx_load_cardinality(spark, odd_tables),
    )


def test_incremental_cardinality_does_not_need_historical_rows(
    spark, odd_tables, tmp_path, destination
):
    timestamped_rows = [
        row for row in by_hand.read_rows(odd_tables, "web_companies") if row[-1]
    ]
    for since in (None, LOAD_CUTOFF.date()):
        rows = [
            row for row in timestamped_rows if (row[-1] >= LOAD_CUTOFF) == bool(since)
        ]
        batch_dir = made_up.write_tables(tmp_path / str(since), web_companies=rows)
        actual = approx_load_cardinality(spark, batch_dir, destination, since)
    assert_same_rows(actual, approx_load_cardinality(spark, odd_tables))


def test_frequent_titles(spark, tables):
    counts = Counter(
        (row[1] or "").strip(" ").lower()
        for row in by_hand.read_rows(tables, "web_companies")
    )
    del counts[""]
    error_bound = 0.001 * counts.total()
    actual = dict(approx_frequent_titles(spark, tables).collect())
    assert {
        title for title, count in counts.items() if count >= 2 * error_bound
    } <= actual.keys()
    assert all(
        abs(estimate - counts[title]) <= error_bound <= counts[title]
        for title, estimate in actual.items()
    )


def test_name_overlap(spark, tables):
    register = set(stated("register_survivors", tables)[NAME].to_pylist())
    web = set(stated("web_survivors", tables)[NAME].to_pylist())
    exact_counts = [
        len(names) for names in (register, web, register | web, register & web)
    ]
    assert list(approx_name_overlap(spark, tables).first()) == pytest.approx(
        exact_counts, rel=0.03
    )

"""Tests that data quality checks report the correct violation counts."""

import pytest
from pyspark.sql.functions import length

from firmlink.operators.checks import (
    ConstraintViolation,
    RowCheck,
    accepted_values,
    enforce_checks,
    not_null,
    run_checks,
    unique,
    unique_key,
)
from tests.comparing import assert_same_rows, create_df


@pytest.fixture
def codes(spark):
    return create_df(
        spark, zip(["a", "a", "a", "bb", "bb", "c", None, None]), "code string"
    )


def test_each_check_type_counts_violations(codes):
    length_check = RowCheck("short", ("code",), length("code") == 1)
    values_check = accepted_values("code", ["a", "c"])
    checks = [
        not_null("code"),
        unique("code"),
        unique_key("code"),
        values_check,
        length_check,
    ]
    expected = {
        "not_null": 2,
        "unique": 2,
        "unique_key": 3,
        "accepted_values": 1,
        "short": 2,
    }
    expected_failures = [
        (name, "code", 8, count, False) for name, count in expected.items()
    ]
    assert_same_rows(run_checks(codes, checks), expected_failures)
    assert_same_rows(
        run_checks(codes.limit(0), checks),
        [(name, "code", 0, 0, True) for name in expected],
    )


def test_enforce_checks_reports_all_failures(codes):
    enforce_checks(codes.dropna().distinct(), [not_null("code"), unique("code")])
    with pytest.raises(
        ConstraintViolation, match=r"unique\(code\): 2; not_null\(code\): 2"
    ):
        enforce_checks(codes, [not_null("code"), unique("code")])

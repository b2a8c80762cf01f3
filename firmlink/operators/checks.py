"""Declarative data quality checks, evaluated in as few passes as possible."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class RowCheck:
    """A check that counts rows where ``holds`` is false. Null passes, as in a SQL CHECK constraint."""

    name: str
    columns: tuple[str, ...]
    holds: Column


@dataclass(frozen=True)
class GroupCheck:
    """A check that groups by ``columns`` and sums ``failures``, which may use the group's row count, ``copies``.

    Groups with a null in any grouping column pass.
    """

    name: str
    columns: tuple[str, ...]
    failures: Column


Check = RowCheck | GroupCheck


class ConstraintViolation(Exception):
    """Raised when data about to be published violates a declared constraint."""


def not_null(column: str, name: str = "not_null") -> Check:
    """Build a check that counts one failure per null value."""
    return RowCheck(name, (column,), col(column).isNotNull())


def unique(*columns: str, name: str = "unique") -> Check:
    """Build a check that counts one failure per distinct value that has duplicates."""
    return GroupCheck(name, columns, (col("copies") > 1).cast("bigint"))


def unique_key(*columns: str, name: str = "unique_key") -> Check:
    """Build a check that counts one failure per row beyond the first for each key."""
    return GroupCheck(name, columns, col("copies") - 1)


def accepted_values(
    column: str, values: Sequence[str], name: str = "accepted_values"
) -> Check:
    """Build a check that counts one failure per distinct value not in ``values``."""
    return GroupCheck(name, (column,), (~col(column).isin(*values)).cast("bigint"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check: ``check_name, column_name, checked_rows, failures, passed``.

    All row checks share one scan without shuffling input rows. Each group check reads only its columns.
    """
    results = [
        _run_group_check(df, check) for check in checks if isinstance(check, GroupCheck)
    ]
    row_check_results = [
        _build_check_result(check, count("*"), count_if(~check.holds))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    if row_check_results:
        results.append(df.agg(array(*row_check_results).alias("outcomes")))
    report = reduce(DataFrame.union, results).select(inline("outcomes"))
    return report.withColumn("passed", col("failures") == 0)


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Run the checks and, if any fail, raise a :class:`ConstraintViolation` listing every failed check."""
    failed_checks = [
        result for result in run_checks(df, checks).collect() if not result.passed
    ]
    if failed_checks:
        raise ConstraintViolation(
            "; ".join(
                f"{row.check_name}({row.column_name}): {row.failures}"
                for row in failed_checks
            )
        )


def _run_group_check(df: DataFrame, check: GroupCheck) -> DataFrame:
    group_counts = df.groupBy(*check.columns).agg(count("*").alias("copies"))
    all_not_null = reduce(and_, (col(name).isNotNull() for name in check.columns))
    failures = F.sum(when(all_not_null, check.failures))
    return group_counts.agg(
        array(_build_check_result(check, F.sum("copies"), failures)).alias("outcomes")
    )


def _build_check_result(check: Check, checked_rows: Column, failures: Column) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(", ".join(check.columns)).alias("column_name"),
        coalesce(checked_rows, lit(0)).alias("checked_rows"),
        coalesce(failures, lit(0)).alias("failures"),
    )

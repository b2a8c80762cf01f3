"""Size and cost heuristics for when to broadcast, repartition or materialize a DataFrame.

PySpark has no public API for the size estimate that ``explain("cost")`` prints, so this module
inspects query plans through the JVM. It is the only module that does so.
"""

from collections.abc import Sequence
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode

from firmlink.session import run_concurrently
from firmlink.sinks.scratch import materialize

# Plan nodes that only scan stored data, and the wider set that never multiplies rows.
_SCAN_OPERATORS = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "SubqueryAlias",
    "Project",
    "Filter",
    "Union",
}
_NON_EXPANDING_OPERATORS = _SCAN_OPERATORS | {
    "Aggregate",
    "Deduplicate",
    "Repartition",
    "ResolvedHint",
    "LeftSemi",
    "LeftAnti",
}

# Below these sizes per core, a scan or shuffle output may leave cores idle.
_SCAN_BYTES_PER_CORE = 64 * 2**20
_SHUFFLE_BYTES_PER_CORE = 2**20

_MUCH_LARGER_RATIO = 8


def _plan_contains_only(operators: set[str], rows: DataFrame) -> bool:
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if (node.joinType().toString() if name == "Join" else name) not in operators:
            return False
        stack += (children.apply(i) for i in range(children.size()))
    return True


def estimate_max_bytes(rows: DataFrame) -> float:
    """Return Spark's size estimate for ``rows``, or infinity if an operator may multiply rows."""
    if not _plan_contains_only(_NON_EXPANDING_OPERATORS, rows):
        return inf
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_unique(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the plan guarantees that ``keys`` are unique, e.g. after grouping by them."""
    distinct_keys = rows._jdf.queryExecution().optimizedPlan().distinctKeys().toSeq()
    key_sets = (distinct_keys.apply(i).toSeq() for i in range(distinct_keys.size()))
    return any(
        all(columns.apply(j).name() in keys for j in range(columns.size()))
        for columns in key_sets
    )


def is_much_larger(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether ``rows`` is large enough that reducing it justifies extra work on ``other``."""
    return estimate_max_bytes(rows) > estimate_max_bytes(other) * _MUCH_LARGER_RATIO


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the size limit; otherwise leave it to be shuffled."""
    threshold = get_broadcast_threshold(rows) if max_bytes is None else max_bytes
    return broadcast(rows) if estimate_max_bytes(rows) <= threshold else rows


def repartition_if_small(rows: DataFrame, is_shuffled: bool = False) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    threshold = cores * (
        _SHUFFLE_BYTES_PER_CORE if is_shuffled else _SCAN_BYTES_PER_CORE
    )
    return (
        rows
        if rows.isStreaming or estimate_max_bytes(rows) > threshold
        else rows.repartition(cores)
    )


def is_scan_only(rows: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects, making it cheap to recompute."""
    return _plan_contains_only(_SCAN_OPERATORS, rows)


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for repeated reads, unless it is already a scan of stored data."""
    return rows if is_scan_only(rows) else materialize(rows)


def make_all_reusable(*dfs: DataFrame) -> list[DataFrame]:
    """Apply :func:`reusable` to independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(reusable, df) for df in dfs))


def with_pushdown_barrier(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing predicate pushdown from evaluating it again.

    The optimizer inlines a projected expression into each filter it pushes down, but it never
    pushes a filter below the generator that produces the filter's input.
    """
    return rows.select("*", explode(array(expr)).alias(output_col))

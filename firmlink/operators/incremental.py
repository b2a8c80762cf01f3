"""Incremental join of two append-only inputs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from firmlink.session import run_concurrently


class IncrementalInput(NamedTuple):
    """A join input split into previously processed rows and newly added rows."""

    known: DataFrame
    new: DataFrame


def incremental_join(
    join_func: Callable[[DataFrame, DataFrame], DataFrame],
    left: IncrementalInput,
    right: IncrementalInput,
) -> DataFrame:
    """Return each joined pair that involves a new row exactly once, without recomputing existing pairs."""
    new_left_pairs, known_left_pairs = run_concurrently(
        left.new.sparkSession,
        lambda: join_func(left.new, right.known.unionByName(right.new)),
        lambda: join_func(left.known, right.new),
    )
    return new_left_pairs.unionByName(known_left_pairs)

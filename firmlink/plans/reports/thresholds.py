"""Single-pass aggregation of metrics for every edit-distance threshold."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when


def aggregate_per_threshold(
    df: DataFrame, max_edits: int, **metrics: Callable[[int], Column]
) -> DataFrame:
    """Return one row per ``max_distance`` from 0 to ``max_edits``, even if ``df`` is empty.

    Each metric maps a threshold to an aggregate expression.
    """

    def build_metrics_struct(threshold: int) -> Column:
        aggregates = (metric(threshold).alias(name) for name, metric in metrics.items())
        return struct(lit(threshold).alias("max_distance"), *aggregates)

    thresholds = array(*map(build_metrics_struct, range(max_edits + 1)))
    return df.agg(thresholds.alias("thresholds")).select(inline("thresholds"))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning zero if none do."""
    return coalesce(F.sum(when(condition, value)), lit(0))

"""Row numbering and top-N selection without a window over an entire table or group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from firmlink.operators.sizing import reusable
from firmlink.sinks.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

_PRESELECTION_SLICES = 64


def with_row_numbers(
    df: DataFrame, output_col: str, start: int = 1, compact: bool = False
) -> DataFrame:
    """Prepend a column of consecutive row numbers from ``start``, preserving any sort order.

    Rows are materialized with their position in the partition, so a recomputed task cannot
    renumber them. Only partition sizes are collected, to compute offsets. ``compact`` is passed to
    :func:`materialize`.
    """
    indexed = materialize(
        df.withColumn("_place", monotonically_increasing_id()), compact=compact
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = (
        expr(f"array({offsets})")[partition_id] + col("_place") % 2**_POSITION_BITS
    )
    return indexed.select(row_number.alias(output_col), *df.columns)


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by the ``order_by`` columns, which must uniquely identify a row.

    Unlike ``orderBy().limit()``, this avoids moving rows to a single partition. It ranks only the
    sort columns to find the nth row, then uses that row as a filter cutoff.
    """
    df = reusable(df)
    if df.count() <= n:
        return df
    ranked = with_row_numbers(df.select(*order_by).orderBy(*order_by), "_rank")
    cutoff = ranked.filter(col("_rank") == n).agg(F.max(struct(*order_by)))
    return df.filter(struct(*order_by) <= cutoff.scalar())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the
    shuffle. For larger ``n``, a salted pass prefilters the groups instead.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(df, *keys, pmod(xxhash64(*order_by), lit(_PRESELECTION_SLICES)))
    return keep_top_n(df, *keys)

"""Per-key state change detection over timestamped observations."""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from firmlink.functions.times import interval_since_epoch
from firmlink.operators.dedup import keep_greatest
from firmlink.operators.sizing import broadcast_if_small
from firmlink.session import HOT_KEY_ROWS
from firmlink.sinks.scratch import materialize

_MAX_SLICES = 4_096


def detect_state_changes(
    observations: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first observation and every later one where ``state_cols`` change.

    Rows with the same key and time are deduplicated to the greatest state; null keys and times are dropped.
    Added columns: ``previous``, a struct of the preceding observation's time and state;
    ``change_no``, starting at 1; and ``next_change_at``.

    A normal key uses one window partition. A hot key with too many rows for one task is split into
    time slices of equal row count, which are reconciled through their first and last rows.
    """
    deduplicated = materialize(
        keep_greatest(
            observations.dropna(subset=[key, time_col]), [key, time_col], state_cols
        )
    )
    max_rows_per_task = HOT_KEY_ROWS.of(deduplicated.sparkSession)
    hot_keys = (
        deduplicated.groupBy(xxhash64(key).alias("_hot"))
        .count()
        .filter(col("count") > max_rows_per_task)
    )
    hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if not hot_row_count:
        return _detect_changes_per_key(deduplicated, key, time_col, state_cols)

    hot_keys = broadcast_if_small(materialize(hot_keys))
    is_hot = xxhash64(key) == col("_hot")
    normal_df, hot_df = (
        deduplicated.join(hot_keys, is_hot, how) for how in ("left_anti", "left_semi")
    )
    sliced = _with_time_slices(
        hot_df, time_col, min(ceil(hot_row_count / max_rows_per_task), _MAX_SLICES)
    )
    return _detect_changes_per_key(normal_df, key, time_col, state_cols).unionByName(
        _detect_changes_per_slice(sliced, key, time_col, state_cols)
    )


def _is_state_change(state_cols: Sequence[str]) -> Column:
    previous_state = struct(*(col("previous")[name].alias(name) for name in state_cols))
    return col("previous").isNull() | (previous_state != struct(*state_cols))


def _detect_changes_per_key(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(time_col)
    return (
        df.withColumn("previous", lag(struct(time_col, *state_cols)).over(key_window))
        .filter(_is_state_change(state_cols))
        .withColumn("change_no", F.row_number().over(key_window).cast("bigint"))
        .withColumn("next_change_at", lead(time_col).over(key_window))
    )


def _with_time_slices(df: DataFrame, time_col: str, num_slices: int) -> DataFrame:
    with_seconds = df.withColumn(
        "_seconds", interval_since_epoch(time_col).cast("decimal(20, 6)").cast("double")
    )
    quantiles = with_seconds.approxQuantile(
        "_seconds", [i / num_slices for i in range(1, num_slices)], 0.1 / num_slices
    )
    bucketizer = Bucketizer(
        splits=sorted({-inf, *quantiles, inf}), inputCol="_seconds", outputCol="_slice"
    )
    return bucketizer.transform(with_seconds).drop("_seconds")


def _detect_changes_per_slice(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    is_last = lead(time_col).over(slice_window).isNull()
    is_boundary = is_last | lag(time_col).over(slice_window).isNull()
    # A key's boundary rows share one small window partition. Interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        key, when(~col("_edge"), col("_slice"))
    ).orderBy(time_col)

    observation = struct(time_col, *state_cols)
    changes = (
        df.withColumns(
            {"previous": lag(observation).over(slice_window), "_edge": is_boundary}
        )
        .withColumn(
            "previous", coalesce("previous", lag(observation).over(boundary_window))
        )
        .filter(_is_state_change(state_cols))
    )

    row_number = F.row_number().over(slice_window)
    preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        changes.withColumns(
            {
                "change_no": row_number,
                "next_change_at": lead(time_col).over(slice_window),
                "_edge": is_boundary,
                "_slice_size": when(is_last, row_number),
            }
        )
        .withColumns(
            {
                "next_change_at": coalesce(
                    "next_change_at", lead(time_col).over(boundary_window)
                ),
                "_earlier": coalesce(
                    F.sum("_slice_size").over(preceding_window), lit(0)
                ),
            }
        )
        .withColumn(
            "change_no", col("change_no") + first("_earlier").over(slice_window)
        )
        .drop("_slice", "_edge", "_slice_size", "_earlier")
    )

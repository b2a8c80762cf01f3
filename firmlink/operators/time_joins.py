"""Temporal range joins, implemented as equi-joins on a key and a time bucket.

Joining on the key alone would produce a Cartesian product of each hot key's rows.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
)

from firmlink.functions.times import interval_since_epoch
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join

# Sentinel for open-ended intervals, in epoch seconds; later than any timestamp.
_OPEN_END_SECONDS = 2**38


def _seconds(time_col: str) -> Column:
    return interval_since_epoch(time_col).cast("bigint")


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join events to intervals on ``key`` where ``start_col <= time_col < end_col``; a null end is unbounded.

    Intervals range from seconds to open-ended, so no single bucket width fits. Each uses the
    smallest width among 1, 16, 256, ... seconds at which it spans at most two buckets, and an
    event probes only the widths used by its key's intervals.
    """
    start_seconds = _seconds(start_col)
    end_seconds = coalesce(_seconds(end_col), lit(_OPEN_END_SECONDS))
    width_bits = (
        F.ceil(log(16.0, greatest(end_seconds - start_seconds, lit(1)))) * 4
    ).cast("int")
    intervals = reusable(intervals).withColumn("_bits", width_bits)

    def to_bucket(seconds: Column) -> Column:
        return call_function("shiftright", seconds, col("_bits"))

    probes = skew_join(events, intervals.select(key, "_bits").distinct(), key)
    candidates = skew_join(
        probes.withColumn("_cell", to_bucket(_seconds(time_col))),
        intervals.withColumn(
            "_cell", explode(sequence(to_bucket(start_seconds), to_bucket(end_seconds)))
        ),
        [key, "_bits", "_cell"],
    )
    has_ended = (col(end_col) <= col(time_col)).eqNullSafe(True)
    return candidates.filter((col(start_col) <= col(time_col)) & ~has_ended).drop(
        "_bits", "_cell"
    )


def time_bucket(time_col: str, max_gap: timedelta) -> Column:
    """Return a bucket index such that times within ``max_gap`` fall in the same or adjacent buckets."""
    return floor(_seconds(time_col) / (ceil(max_gap.total_seconds()) + 1))


def time_proximity_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join on ``key`` where the timestamps are at most ``max_gap`` apart in either direction."""
    right_bucket = time_bucket(right_time_col, max_gap)
    candidates = skew_join(
        left.withColumn("_cell", time_bucket(left_time_col, max_gap)),
        right.withColumn(
            "_cell", explode(sequence(right_bucket - 1, right_bucket + 1))
        ),
        [key, "_cell"],
    )
    return candidates.filter(
        F.abs(col(left_time_col) - col(right_time_col)) <= lit(max_gap)
    ).drop("_cell")

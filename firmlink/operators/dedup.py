"""Deterministic deduplication by key. Rows are selected by value, regardless of input order.

The operators use map-side partial aggregation, so a key with millions of duplicates
shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from firmlink.operators.sizing import (
    get_broadcast_threshold,
    is_scan_only,
    estimate_max_bytes,
)
from firmlink.operators.skew import build_bloom_filter
from firmlink.sinks.scratch import materialize

# Deduplicates a DataFrame to one row per key, given the key columns and the ordering columns.
Deduplicator = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def keep_smallest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return each key with its smallest ``order`` tuple and the ``totals`` aggregates.

    Nulls sort first and strings sort by code point.
    """
    return _deduplicate_by_key(F.min, rows, keys, order, **totals)


def sift_smallest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_smallest`, optimized for wide rows with mostly unique keys.

    For a large stored table, key hashes are counted first. A row whose hash occurs once has no
    duplicates, so it skips the sort and shuffle. This costs two extra scans.
    """
    if not is_scan_only(rows) or not 0 < get_broadcast_threshold(
        rows
    ) < estimate_max_bytes(rows):
        return keep_smallest(rows, keys, order)
    hashed = rows.withColumn("_key", F.hash(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    flagged = build_bloom_filter(duplicate_hashes, ["_key"]).marked(
        hashed, "_may_repeat"
    )
    deduplicated = keep_smallest(flagged.filter("_may_repeat"), keys, order)
    return deduplicated.union(
        flagged.filter("NOT _may_repeat").select(*deduplicated.columns)
    )


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest ``order`` tuple.

    Nulls sort first and strings sort by code point.
    """
    return _deduplicate_by_key(F.max, rows, keys, order)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: Column,
) -> DataFrame:
    values = struct(*(name for name in order if name not in keys))
    # Spark uses sort-based aggregation for structs, which is fastest when the 8-byte sort prefixes differ.
    # Addresses share a common prefix, so group by the key hash first.
    grouped = rows.groupBy(xxhash64(*keys), *keys)
    deduplicated = grouped.agg(
        agg_func(values).alias("_kept"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return deduplicated.select(*keys, "_kept.*", *totals)

"""A skew-resistant equi-join that handles hot keys on either side."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from firmlink.operators.sizing import (
    broadcast_if_small,
    get_broadcast_threshold,
    is_much_larger,
    is_scan_only,
    is_unique,
    reusable,
    estimate_max_bytes,
    repartition_if_small,
)
from firmlink.session import HOT_KEY_ROWS
from firmlink.sinks.scratch import materialize

# Broadcast limit for the hot key table, enough for about four million keys.
_MAX_GRID_BYTES = 64 * 2**20

# If a row can match more broadcast rows than this, its side is repartitioned before the join.
_MAX_FAN_OUT = 100

# Grid cells are hash-partitioned, so each task needs several small cells to balance the load.
_CELLS_PER_TASK = 8
_MAX_CELLS_PER_PARTITION = 32

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# The Bloom filter is a table of pages of 64-bit words, and each key sets a few bits in one word.
# At this many bits per key, the false positive rate is below 1%.
_PAGE_WORDS = 16
_PAGE_BITS = _PAGE_WORDS * 64
_PAGE_ROW_BYTES = 192
_BITS_PER_KEY = 16
_MAX_HASH_FUNCTIONS = 4

# Broadcast limit for a materialized Bloom filter, enough for about 268 million bits.
_MAX_FILTER_BYTES = 48 * 2**20


@dataclass(frozen=True)
class BloomFilter:
    """Filters rows on ``keys`` with no false negatives and few false positives. Keeps all if ``table`` is None."""

    keys: Sequence[str]
    table: DataFrame | None = None
    pages: int = 1
    marks: int = 1

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.marked(df, "_passes").filter("_passes").drop("_passes")

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row passes the filter."""
        if self.table is None:
            return df.withColumn(output_col, lit(True))
        with_pages = _add_hash_and_page(df, self.keys, self.pages).join(
            broadcast(self.table), "_page", "left"
        )
        return with_pages.withColumn(output_col, self._holds(col("_hash"))).drop(
            "_hash", "_page", "_words"
        )

    def early(self, df: DataFrame) -> DataFrame:
        """Apply the filter as a semi-join, which Spark may push down below upstream operators."""
        if self.table is None:
            return df
        key_hash = xxhash64(*self.keys)
        condition = (_page(key_hash, self.pages) == col("_page")) & self._holds(
            key_hash
        )
        return df.join(broadcast(self.table), condition, "left_semi")

    def _holds(self, key_hash: Column) -> Column:
        unset_bits = bitwise_not(get("_words", _get_word_index(key_hash)))
        return (
            _build_bit_mask(key_hash, self.marks).bitwiseAND(unset_bits).eqNullSafe(0)
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sparse: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` without sending all rows of a hot key to one task.

    A side within Spark's broadcast threshold is broadcast. Otherwise, a much larger left side is
    first Bloom-filtered to drop most unmatched rows. The join keys are then counted, and hot keys
    are salted by :func:`salted_join`.

    Pass the side that is likely to be smaller as ``right``: its size is checked first, and if it
    fits, ``left`` is neither materialized nor shuffled. Set ``sparse`` for an inner join with many
    unmatched rows on both sides, so that most of them are dropped before the shuffle.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Join type must be one of {_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            "Keys are hashed, so they must have the same types on both sides"
        )
    broadcast_threshold = get_broadcast_threshold(left)
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()

    may_fan_out = how == "inner" and not is_unique(right, keys)
    if estimate_max_bytes(right) > broadcast_threshold:
        right = reusable(right)
    if estimate_max_bytes(right) <= broadcast_threshold:
        # Repartitioning a small left side is cheaper than materializing the right to measure fan-out.
        if (
            may_fan_out
            and not is_scan_only(right)
            and (repartitioned := repartition_if_small(left)) is not left
        ):
            left = repartitioned
        elif may_fan_out:
            right = reusable(right)
            left = _repartition_for_fan_out(left, right, keys)
        return left.join(broadcast(right), keys, how)
    sparse = sparse and how == "inner"
    if (
        how in ("inner", "left_semi")
        and is_much_larger(left, right)
        and not (sparse and is_scan_only(left))
    ):
        left = bloom_semi_join(left, right, keys)
    left = reusable(left)
    if how == "inner" and estimate_max_bytes(left) <= broadcast_threshold:
        return broadcast(left).join(
            _repartition_for_fan_out(right, left, keys), keys, how
        )
    if sparse:
        left = build_bloom_filter(right, keys)(left)
        right = build_bloom_filter(left, keys)(right)
    salt_grids = build_hot_key_grids(
        left,
        right,
        keys,
        HOT_KEY_ROWS.of(left.sparkSession),
        split_right=how == "inner",
    )
    return salted_join(left, right, keys, salt_grids, how)


def build_hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_pairs_per_task: float,
    split_right: bool = True,
) -> DataFrame:
    """Return left and right salt bucket counts for each key with more than ``max_pairs_per_task`` row pairs."""
    max_cells = _MAX_CELLS_PER_PARTITION * _get_shuffle_partitions(left)
    key_hash = xxhash64(*keys).alias("_key")
    tagged = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    key_counts = tagged.groupBy("_key").agg(
        greatest(count_if("is_left"), lit(1.0)).alias("left_rows"),
        greatest(count_if(~col("is_left")), lit(1.0)).alias("right_rows"),
    )
    num_pairs = col("left_rows") * col("right_rows")
    size_ratio = col("left_rows") / col("right_rows")
    num_cells = ceil(
        least(num_pairs * _CELLS_PER_TASK / max_pairs_per_task, lit(max_cells))
    )
    left_buckets = (
        least(ceil(sqrt(num_cells * size_ratio)), num_cells)
        if split_right
        else num_cells
    )
    bucket_counts = left_buckets.cast("int").alias("_left_slices"), ceil(
        num_cells / left_buckets
    ).cast("int").alias("_right_slices")
    return materialize(
        key_counts.filter(num_pairs > max_pairs_per_task).select("_key", *bucket_counts)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_grids: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted. ``salt_grids`` affects only the partitioning, not the result.

    Each listed key is spread over a grid of (left salt, right salt) cells. A row gets one salt for its
    own side and is replicated across the other side's salts, so each pair joins in exactly one cell.
    """
    if salt_grids.isEmpty():
        return left.join(right.hint("merge"), list(keys), how)
    salt_grids, salt_cols = broadcast_if_small(salt_grids, _MAX_GRID_BYTES), [
        "_left_salt",
        "_right_salt",
    ]
    # An explicit partition count stops AQE from coalescing cells that are small in bytes but yield many pairs.
    left, right = (
        _add_salt(df, keys, salt_grids, side, other_side).repartition(
            _get_shuffle_partitions(df), *keys, *salt_cols
        )
        for df, side, other_side in ((left, "left", "right"), (right, "right", "left"))
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows of ``left`` whose key is in ``right``, plus a few false positives, without shuffling ``left``.

    The Bloom filter on the keys of ``right`` is capped at the broadcast threshold. It is skipped
    if there are more keys than bits, since nearly every row would pass.
    """
    return _build_bloom_filter(
        right, keys, get_broadcast_threshold(left), stored=False
    ).early(left)


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> BloomFilter:
    """Build a reusable, materialized filter that acts like :func:`bloom_semi_join` against ``df``.

    Each row takes only a few bits, so the filter is allowed to exceed the broadcast threshold. It is
    a no-op if the session disables broadcasts.
    """
    return _build_bloom_filter(
        df,
        keys,
        _MAX_FILTER_BYTES if get_broadcast_threshold(df) > 0 else 0,
        stored=True,
    )


def _build_bloom_filter(
    df: DataFrame, keys: Sequence[str], max_bytes: int, stored: bool
) -> BloomFilter:
    max_pages = max_bytes // _PAGE_ROW_BYTES
    if (
        max_pages < 1
        or (key_count := _estimate_distinct_keys(df, keys) if stored else df.count())
        > max_pages * _PAGE_BITS
    ):
        return BloomFilter(keys)
    num_pages = min(key_count * _BITS_PER_KEY // _PAGE_BITS + 1, max_pages)
    # A heavily loaded filter has a lower false positive rate with fewer hash functions.
    num_hashes = min(
        max(num_pages * _PAGE_BITS // (2 * key_count + 1), 1), _MAX_HASH_FUNCTIONS
    )
    key_hash = col("_hash")
    masks = _add_hash_and_page(df, keys, num_pages).select(
        "_page",
        _get_word_index(key_hash).alias("word"),
        _build_bit_mask(key_hash, num_hashes).alias("mask"),
    )
    words = (expr(f"bit_or(if(word = {i}, mask, 0L))") for i in range(_PAGE_WORDS))
    table = masks.groupBy("_page").agg(array(*words).alias("_words"))
    return BloomFilter(
        keys, materialize(table) if stored else table, num_pages, num_hashes
    )


def _add_hash_and_page(df: DataFrame, keys: Sequence[str], num_pages: int) -> DataFrame:
    return df.withColumn("_hash", xxhash64(*keys)).withColumn(
        "_page", _page(col("_hash"), num_pages)
    )


def _page(key_hash: Column, num_pages: int) -> Column:
    """Derive the page index from the hash's high 32 bits. The word index and bit mask use the low 32."""
    return shiftrightunsigned(key_hash, 32) % num_pages


def _get_word_index(key_hash: Column) -> Column:
    return (
        shiftright(key_hash, 6 * _MAX_HASH_FUNCTIONS)
        .bitwiseAND(_PAGE_WORDS - 1)
        .cast("int")
    )


def _build_bit_mask(key_hash: Column, num_hashes: int) -> Column:
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(num_hashes)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )


def _estimate_distinct_keys(df: DataFrame, keys: Sequence[str]) -> int:
    return df.agg(approx_count_distinct(xxhash64(*keys), 0.1)).first()[0]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_for_fan_out(
    df: DataFrame, broadcast_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` evenly if joining it to ``broadcast_df`` may cause high fan-out."""
    # The broadcast side is small enough to count in a single task, which avoids a shuffle.
    key_counts = (
        broadcast_df.select(*keys)
        .coalesce(1)
        .groupBy(*keys)
        .agg(count("*").alias("_partners"))
    )
    if key_counts.filter(col("_partners") > _MAX_FAN_OUT).isEmpty():
        return df
    return df.repartition(_get_shuffle_partitions(df))


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    salt_grids: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    """Salt rows by a hash of their content, so that a retried task assigns them to the same cells."""
    num_buckets = coalesce(f"_{side}_slices", lit(1))
    other_num_buckets = coalesce(f"_{other_side}_slices", lit(1))
    salt = coalesce(
        when(num_buckets > 1, pmod(xxhash64(*df.columns), num_buckets)), lit(0)
    )
    with_grids = df.withColumn("_key", xxhash64(*keys)).join(salt_grids, "_key", "left")
    return with_grids.select(
        *df.columns,
        salt.cast("int").alias(f"_{side}_salt"),
        explode(sequence(lit(0), other_num_buckets - 1)).alias(f"_{other_side}_salt"),
    )

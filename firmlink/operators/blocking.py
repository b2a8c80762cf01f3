"""Adaptive, lossless blocking for similarity joins.

A similarity join compares only names that share a block. With a fixed blocking rule, frequent
values ("pty ltd") produce blocks that grow with the data, making the join quadratic. This module
applies the rule recursively within each oversized block, using the unconsumed part of each name,
until the blocks are small.

A rule explodes rows with a ``state`` column into one row per sub-block, with the sub-block's
``key`` and the remaining ``state`` for the next split (null if no further split is possible).
It must emit a row with a null state exactly once. A row with a null key belongs to no sub-block.
The join is exact if every similar pair that shares a block also shares one of its sub-blocks.
The choice of blocks to split then affects only performance, never the result.

The number of blocks per name grows with the data, so names are shuffled before being exploded
into block entries. Each name is shuffled once for each of a few coarse blocks, keyed by ``route``,
and the receiving task subdivides those blocks locally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from firmlink.operators.sizing import estimate_max_bytes
from firmlink.operators.skew import BloomFilter, skew_join, build_bloom_filter
from firmlink.session import HOT_KEY_ROWS, TASK_ENTRIES
from firmlink.sinks.scratch import materialize

# The block IDs to split at one depth: a list if there are few, otherwise a materialized DataFrame.
OversizedBlocks = list[int] | DataFrame

# Block sizes are estimated from a sample in which a block at capacity has about this many rows.
_TARGET_SAMPLE_ROWS = 50

# Each extra level adds overhead for every name, so add one only if a block exceeds capacity by this factor.
_TOLERANCE = 10

# Most candidate pairs are filtered out cheaply. About this many cost as much as one joined row.
_CANDIDATES_PER_ROW = 20

# Split a block before the shuffle if it exceeds this fraction of all names or this multiple of capacity.
_ROUTE_SHARE = 0.01
_ROUTE_CAPACITIES = 200

# Number of routes (hash buckets) that coarse blocks are mapped to.
_NUM_ROUTES = 2**20

# Broadcast threshold for the table of oversized blocks, enough for about four million block IDs.
_MAX_OVERSIZED_BLOCKS_BYTES = 32 * 2**20


class BlockingRule(NamedTuple):
    """The initial ``state`` expression and the function that uses the state to split a block."""

    start: Column
    divide: Callable[[DataFrame], DataFrame]


class JoinSide(NamedTuple):
    """One join input: names keyed by ``route``, sampled block entries, blocking rule and output columns."""

    routed: DataFrame
    shown: DataFrame
    rule: BlockingRule
    columns: Sequence[Column | str]


@dataclass(frozen=True)
class Blocking:
    """A fitted blocking scheme: the blocks to split per depth (``divided``) and the sample fraction (``share``).

    Blocks in ``scattered`` are too large for one task and are split before the shuffle.
    """

    divided: tuple[OversizedBlocks, ...]
    scattered: tuple[OversizedBlocks, ...]
    share: float

    @classmethod
    def fit(
        cls, indexed: DataFrame, rule: BlockingRule, capacity: int, max_depth: int
    ) -> "Blocking":
        """Split blocks larger than ``capacity``, adding levels while any block exceeds the tolerance."""
        sample_fraction = min(_TARGET_SAMPLE_ROWS / capacity, 1.0)
        route_capacity = min(
            max(indexed.count() * _ROUTE_SHARE, capacity), capacity * _ROUTE_CAPACITIES
        )
        sampled = _assign_initial_blocks(indexed.sample(sample_fraction, seed=0), rule)
        splits, pre_shuffle_splits = [], []
        for _ in range(1, max_depth):
            block_sizes = sampled.groupBy("block").agg(
                (count("state") / sample_fraction).alias("size")
            )
            largest_blocks = dict(
                block_sizes.filter(col("size") > capacity)
                .orderBy(desc("size"))
                .take(capacity + 1)
            )
            for blocks_by_depth, threshold in (
                (splits, capacity),
                (pre_shuffle_splits, route_capacity),
            ):
                blocks = [
                    block for block, size in largest_blocks.items() if size > threshold
                ]
                if len(blocks) > capacity:
                    blocks_by_depth.append(
                        materialize(
                            block_sizes.filter(col("size") > threshold).select("block")
                        )
                    )
                elif blocks:
                    blocks_by_depth.append(blocks)
            if max(largest_blocks.values(), default=0) <= capacity * _TOLERANCE:
                break
            sampled = _subdivide_blocks(sampled, rule, splits[-1:])
        return cls(tuple(splits), tuple(pre_shuffle_splits), sample_fraction)

    def assign(self, df: DataFrame, rule: BlockingRule) -> DataFrame:
        """Explode each input row into one row per ``block`` assigned by ``rule``."""
        return _subdivide_blocks(
            _assign_initial_blocks(df, rule), rule, self.divided
        ).drop("state")

    def occupied(
        self, df: DataFrame, rule: BlockingRule, within: BloomFilter | None = None
    ) -> BloomFilter:
        """Build a Bloom filter of the coarse blocks in ``df``, optionally prefiltered by ``within``."""
        blocks = self._coarse(df, rule)
        return build_bloom_filter(within(blocks) if within else blocks, ["block"])

    def side(
        self,
        df: DataFrame,
        rule: BlockingRule,
        *columns: Column | str,
        within: BloomFilter | None = None,
    ) -> JoinSide:
        """Prepare ``df``, which should be materialized, as a :meth:`join` input that outputs ``columns``.

        Pass the other side's :meth:`occupied` filter as ``within`` to prune rows before the shuffle.
        """
        routed, sampled = (
            self._coarse(names, rule) for names in (df, df.sample(self.share, seed=0))
        )
        if within:
            routed, sampled = within(routed), within(sampled)
        sampled = _subdivide_blocks(sampled, rule, self.divided)
        return JoinSide(
            routed.select(*df.columns, "route"),
            sampled.select("route", "block"),
            rule,
            columns,
        )

    def join(self, left: JoinSide, right: JoinSide) -> DataFrame:
        """Join names that share a block, salting any route with too much work for one task.

        Splitting bounds block sizes on the indexed side only; the other side may still be skewed.
        """
        num_partitions, salt_grids = self._layout(left.shown, right.shown)

        def build_block_entries(side: JoinSide, is_left: bool) -> DataFrame:
            # Spark joins DataFrames co-partitioned by ID without reshuffling, regardless of other join keys.
            partitioned = _assign_grid_cells(
                side.routed, salt_grids, is_left
            ).repartitionById(num_partitions, "cell")
            coarse_blocks = self._coarse(
                partitioned.withColumnRenamed("route", "taken"), side.rule
            ).filter("route = taken")
            return _subdivide_blocks(coarse_blocks, side.rule, self.divided).select(
                "block", "cell", *side.columns
            )

        return (
            build_block_entries(left, True)
            .join(build_block_entries(right, False).hint("merge"), ["block", "cell"])
            .drop("cell")
        )

    def _coarse(self, df: DataFrame, rule: BlockingRule) -> DataFrame:
        df = _subdivide_blocks(_assign_initial_blocks(df, rule), rule, self.scattered)
        return df.withColumn("route", pmod("block", lit(_NUM_ROUTES)).cast("int"))

    def _layout(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[int, DataFrame | None]:
        """Return the partition count and the salt grid size (``lines`` by ``columns``) of any skewed routes."""
        spark = left.sparkSession
        combined = left.withColumn("is_left", lit(True)).union(
            right.withColumn("is_left", lit(False))
        )
        block_sizes = combined.groupBy("route", "block").agg(
            (count_if("is_left") / self.share).alias("lefts"),
            (count_if(~col("is_left")) / self.share).alias("rights"),
        )
        cost = expr(
            f"sum(lefts * rights + (lefts + rights) * {_CANDIDATES_PER_ROW}) AS work"
        )
        totals = (F.sum(name).alias(name) for name in ("lefts", "rights"))
        route_stats = materialize(block_sizes.groupBy("route").agg(*totals, cost))
        summary = route_stats.selectExpr(
            "sum(lefts + rights)", "sum(work)", "max(work)"
        ).first()
        entry_count, total_cost, max_route_cost = (value or 0 for value in summary)
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            ceil(entry_count / TASK_ENTRIES.of(spark)),
        )
        cost_per_task = max(
            total_cost / num_partitions, HOT_KEY_ROWS.of(spark) * _CANDIDATES_PER_ROW
        )
        if max_route_cost <= cost_per_task:
            return num_partitions, None
        # Fewer than num_partitions routes can exceed the average task cost, so this table is always small.
        num_cells = F.ceil(col("work") / cost_per_task)
        num_grid_rows = least(
            F.ceil(sqrt(num_cells * expr("(lefts + 1) / (rights + 1)"))), num_cells
        )
        skewed_routes = route_stats.filter(col("work") > cost_per_task)
        return num_partitions, skewed_routes.select(
            "route",
            num_grid_rows.alias("lines"),
            F.ceil(num_cells / num_grid_rows).alias("columns"),
        )


def _assign_grid_cells(
    routed: DataFrame, salt_grids: DataFrame | None, is_left: bool
) -> DataFrame:
    """Add the salted key ``cell``, replicating left records across a grid row and right records down a column.

    The salt is a hash of the record, so a retried task assigns it to the same cells.
    """
    if salt_grids is None:
        return routed.withColumn("cell", col("route"))
    num_salts, num_replicas = (
        coalesce(name, lit(1))
        for name in (("lines", "columns") if is_left else ("columns", "lines"))
    )
    salt = pmod(xxhash64(*routed.columns), num_salts)
    replica = col("copy")
    grid_row, grid_column = (salt, replica) if is_left else (replica, salt)
    cell = col("route") + grid_row * coalesce("columns", lit(1)) + grid_column
    return (
        routed.join(broadcast(salt_grids), "route", "left")
        .withColumn("copy", explode(sequence(lit(0), num_replicas - 1)))
        .select(*routed.columns, cell.cast("int").alias("cell"))
    )


def _assign_initial_blocks(df: DataFrame, rule: BlockingRule) -> DataFrame:
    blocks = rule.divide(df.withColumn("state", rule.start))
    return blocks.filter("key IS NOT NULL").selectExpr(
        *df.columns, "state", "key AS block"
    )


def _subdivide_blocks(
    df: DataFrame, rule: BlockingRule, blocks_by_depth: Sequence[OversizedBlocks]
) -> DataFrame:
    for oversized_blocks in blocks_by_depth:
        sub_blocks = rule.divide(
            _flag_oversized_blocks(df, oversized_blocks).withColumn(
                "state", expr("if(crowded, state, NULL)")
            )
        )
        df = (
            sub_blocks.filter("crowded IS NOT TRUE OR key IS NOT NULL")
            .withColumn("block", expr("if(crowded, xxhash64(block, key), block)"))
            .withColumn("state", expr("if(crowded, state, undivided)"))
            .select(*df.columns)
        )
    return df


def _flag_oversized_blocks(
    df: DataFrame, oversized_blocks: OversizedBlocks
) -> DataFrame:
    """Flag rows in oversized blocks as ``crowded`` and save the pre-split state as ``undivided``."""
    df = df.withColumn("undivided", col("state"))
    if isinstance(oversized_blocks, list):
        return df.selectExpr(
            "*",
            f"block IN ({', '.join(f'{block}L' for block in oversized_blocks)}) AS crowded",
        )
    flags = oversized_blocks.withColumn("crowded", lit(True))
    if estimate_max_bytes(oversized_blocks) <= _MAX_OVERSIZED_BLOCKS_BYTES:
        return df.join(broadcast(flags), "block", "left")
    return skew_join(df, flags, "block", "left")

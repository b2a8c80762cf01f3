"""Greedy assignment for blocks of left endpoints that share the same candidates.

A block (the ``crowd`` column) with m members and n targets represents m * n candidate pairs. In
isolation, its k-th member would be matched to its k-th best target. These matches are guaranteed
up to the first pair with an endpoint that has a better candidate outside the block, so they can
be assigned without expanding the cross product.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from firmlink.operators.assignment import find_mutual_best_edges, greedy_assignment
from firmlink.operators.ranking import with_row_numbers
from firmlink.operators.sizing import make_all_reusable
from firmlink.operators.skew import skew_join
from firmlink.session import HOT_KEY_ROWS
from firmlink.sinks.scratch import materialize

# Expand the remaining block pairs after this many rounds that each eliminate less than 25% of them.
_MAX_STALLED_ROUNDS = 3


def assign_with_blocks(
    candidates: DataFrame,
    members: DataFrame,
    targets: DataFrame,
    left: str,
    right: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Compute :func:`greedy_assignment` over ``candidates`` plus the join of ``members`` and ``targets``.

    ``members`` must be unique on ``left`` and include the block key ``crowd``. ``targets`` must be
    unique on (``crowd``, ``right``) and include the ``order_by`` columns. A row in ``candidates``
    may duplicate the endpoints of a block pair to give it a better rank.
    """
    endpoints = (left, right)
    columns = [*order_by, left, right]
    candidates, members, targets = make_all_reusable(
        candidates.select(*columns), members, targets
    )
    matches = []
    stalled_rounds = 0
    pair_count = _count_pairs(members, targets)
    while (
        pair_count > HOT_KEY_ROWS.of(members.sparkSession)
        and stalled_rounds < _MAX_STALLED_ROUNDS
    ):
        matches.append(
            materialize(
                _find_guaranteed_matches(
                    candidates, members, targets, endpoints, columns
                )
            )
        )
        candidates, members, targets = make_all_reusable(
            *(
                _filter_unassigned(df, matches[-1], endpoints)
                for df in (candidates, members, targets)
            )
        )
        previous_count = pair_count
        pair_count = _count_pairs(members, targets)
        stalled_rounds += pair_count > previous_count * 0.75

    if pair_count:
        expanded_pairs = skew_join(members, targets, "crowd").join(
            candidates, list(endpoints), "left_anti"
        )
        candidates = candidates.union(expanded_pairs.select(*columns))
    return reduce(
        DataFrame.unionByName,
        matches,
        greedy_assignment(candidates, left, right, order_by),
    )


def _count_pairs(members: DataFrame, targets: DataFrame) -> float:
    block_sizes = (
        members.groupBy("crowd")
        .count()
        .join(targets.groupBy("crowd").agg(count("*").alias("offers")), "crowd")
    )
    return (
        block_sizes.agg(F.sum(col("count").cast("double") * col("offers"))).first()[0]
        or 0
    )


def _filter_unassigned(
    df: DataFrame, matches: DataFrame, endpoints: tuple[str, str]
) -> DataFrame:
    for endpoint in set(endpoints).intersection(df.columns):
        df = skew_join(df, matches.select(endpoint), endpoint, "left_anti").select(
            *df.columns
        )
    return df


def _find_guaranteed_matches(
    candidates: DataFrame,
    members: DataFrame,
    targets: DataFrame,
    endpoints: tuple[str, str],
    columns: list[str],
) -> DataFrame:
    left, right = endpoints
    members = _rank_within_block(members, [left])
    targets = _rank_within_block(targets, [name for name in columns if name != left])

    def join_top_ranked(df: DataFrame, ranked: DataFrame) -> DataFrame:
        return skew_join(df, ranked.filter("place = 0").drop("place"), "crowd").select(
            "crowd", *columns
        )

    # These edges include the best candidate for every endpoint.
    explicit_edges = candidates.withColumn(
        "crowd", lit(None).cast(members.schema["crowd"].dataType)
    )
    competing_edges = materialize(
        join_top_ranked(targets, members).unionByName(explicit_edges)
    )
    mutual_best = find_mutual_best_edges(
        competing_edges.unionByName(join_top_ranked(members, targets)),
        endpoints,
        columns,
    )

    tentative_matches = materialize(
        members.join(targets, ["crowd", "place"]).withColumn(
            "standing", struct(*columns)
        )
    )
    conflicts = []
    for endpoint in endpoints:
        best = competing_edges.groupBy(endpoint).agg(
            F.min(struct(struct(*columns).alias("standing"), "crowd")).alias("best")
        )
        # If the best edge comes from the pair's own block, the best edge outside it may still outrank the pair.
        other_block_edges = (
            skew_join(competing_edges, best, endpoint)
            .filter("NOT crowd <=> best.crowd")
            .groupBy(endpoint)
        )
        second_best = other_block_edges.agg(F.min(struct(*columns)).alias("second"))
        best_external = when(
            col("crowd") == col("best.crowd"), col("second")
        ).otherwise(col("best.standing"))
        outranked = (
            tentative_matches.join(best, endpoint, "left")
            .join(second_best, endpoint, "left")
            .filter(best_external < col("standing"))
        )
        conflicts.append(outranked.select("crowd", "place"))
    rank_cutoffs = (
        DataFrame.union(*conflicts).groupBy("crowd").agg(F.min("place").alias("limit"))
    )
    guaranteed_matches = skew_join(
        tentative_matches, rank_cutoffs, "crowd", "left"
    ).filter("limit IS NULL OR place < limit")
    return guaranteed_matches.select(*columns).unionByName(mutual_best).distinct()


def _rank_within_block(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's 0-based rank within its block as ``place``, without a window over the block."""
    numbered = with_row_numbers(df.orderBy("crowd", *order_by), "place")
    block_offsets = numbered.groupBy("crowd").agg(F.min("place").alias("start"))
    return materialize(
        skew_join(numbered, block_offsets, "crowd").selectExpr(
            *df.columns, "place - start AS place"
        )
    )

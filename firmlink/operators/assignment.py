"""Greedy one-to-one assignment (bipartite matching) over ranked candidate pairs."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from firmlink.operators.components import connected_components
from firmlink.operators.dedup import keep_smallest
from firmlink.operators.ranking import top_n_per_group
from firmlink.operators.skew import skew_join
from firmlink.session import TASK_EDGES
from firmlink.sinks.scratch import materialize

# A round has stalled if more than this fraction of the candidates remains.
_STALL_RATIO = 0.75

# Number of top candidates per endpoint to consider after a stall. The rest are deferred to later rounds.
_LOOK_AHEAD = 500

# A candidate's 1-based rank within its left endpoint and within its right endpoint.
_RANK_COLUMNS = ("left_rank", "right_rank")


def greedy_assignment(
    candidates: DataFrame, left: str, right: str, order_by: Sequence[str]
) -> DataFrame:
    """Select candidates in ``order_by`` order, skipping any with an endpoint that is already assigned.

    Candidates must be unique on (``left``, ``right``). These columns also break ties in ``order_by``.

    A candidate that ranks first at both endpoints is always selected, so each round selects all
    mutual best candidates and drops those that conflict with them. Chains and groups of ties yield
    only one match per round, so they are scanned sequentially in partitions of bounded size.
    """
    edges_per_task = TASK_EDGES.of(candidates.sparkSession)
    endpoints = (left, right)
    order_by = [*order_by, *endpoints]
    remaining = materialize(candidates.select(*order_by))
    remaining_count = remaining.count()
    matches = [materialize(find_mutual_best_edges(remaining, endpoints, order_by))]
    while True:
        for endpoint in endpoints:
            remaining = skew_join(
                remaining, matches[-1].select(endpoint), endpoint, "left_anti"
            )
        remaining = materialize(remaining)
        previous_count = remaining_count
        remaining_count = remaining.count()
        if remaining_count <= edges_per_task:
            final_edges = remaining.repartition(1).withColumns(
                dict.fromkeys(_RANK_COLUMNS, lit(1))
            )
            return reduce(
                DataFrame.unionByName,
                matches,
                _assign_within_partitions(final_edges, endpoints, order_by),
            )
        if remaining_count > previous_count * _STALL_RATIO:
            matches.append(
                materialize(
                    _assign_within_partitions(
                        _partition_top_edges(
                            remaining, endpoints, order_by, edges_per_task
                        ),
                        endpoints,
                        order_by,
                    )
                )
            )
        else:
            matches.append(
                materialize(find_mutual_best_edges(remaining, endpoints, order_by))
            )


def find_mutual_best_edges(
    edges: DataFrame, endpoints: tuple[str, str], order_by: list[str]
) -> DataFrame:
    """Return the edges that rank first at both of their endpoints."""
    best_per_left, best_per_right = (
        keep_smallest(edges, [endpoint], order_by) for endpoint in endpoints
    )
    return best_per_left.join(best_per_right, list(endpoints), "left_semi")


def _partition_top_edges(
    edges: DataFrame,
    endpoints: tuple[str, str],
    order_by: list[str],
    edges_per_task: int,
) -> DataFrame:
    """Return the edges in the top N at both endpoints, range-partitioned by connected component."""
    top_per_left, top_per_right = (
        top_n_per_group(edges, [endpoint], order_by, _LOOK_AHEAD, rank_col)
        for endpoint, rank_col in zip(endpoints, _RANK_COLUMNS)
    )
    top_edges = materialize(
        top_per_left.join(
            top_per_right.select(*endpoints, _RANK_COLUMNS[1]), list(endpoints)
        )
    )
    num_partitions = ceil(top_edges.count() / edges_per_task)
    if num_partitions == 1:
        return top_edges.repartition(num_partitions)
    node_ids = [
        concat(lit(f"{side}:"), col(endpoint).cast("string"))
        for side, endpoint in enumerate(endpoints)
    ]
    components = connected_components(top_edges.select(*node_ids)).select(
        "node", "component"
    )
    labelled = skew_join(top_edges.withColumn("node", node_ids[0]), components, "node")
    return labelled.repartitionByRange(num_partitions, "component", *order_by).select(
        *top_edges.columns
    )


def _assign_within_partitions(
    edges: DataFrame, endpoints: tuple[str, str], order_by: list[str]
) -> DataFrame:
    """Scan each partition in order and return the edges guaranteed to be in the global assignment.

    An edge is accepted only if its ranks show that all better edges at both endpoints were rejected
    in the same partition. The result is therefore correct for any partitioning.
    """
    columns = (*endpoints, *_RANK_COLUMNS)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned_left = set()
        assigned_right = set()
        left_rejections = Counter()
        right_rejections = Counter()

        def try_assign(left, right, left_rank: int, right_rank: int) -> bool:
            if left in assigned_left or right in assigned_right:
                left_rejections[left] += 1
                right_rejections[right] += 1
                return False
            if (
                left_rejections[left] + 1 < left_rank
                or right_rejections[right] + 1 < right_rank
            ):
                return False
            assigned_left.add(left)
            assigned_right.add(right)
            return True

        for batch in batches:
            values = (batch[name].to_numpy(zero_copy_only=False) for name in columns)
            yield batch.filter(pa.array(map(try_assign, *values), pa.bool_()))

    return (
        edges.sortWithinPartitions(*order_by)
        .mapInArrow(assign_partition, edges.schema)
        .select(*order_by)
    )

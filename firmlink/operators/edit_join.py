"""Edit distance similarity join on names, implemented as an equi-join.

If a name is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and
shifted by no more than the number of segments before it (Li, Deng, Wang and Feng,
"Pass-Join", VLDB 2011). One side therefore uses its segments as blocking keys, and the other
probes every position they could have shifted to. Removing the shared segment from two similar
names leaves strings that are still within ``k`` edits, so an oversized block is split by
segmenting those remainders recursively.
"""

import json
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    when,
)

from firmlink.operators.blocking import Blocking, BlockingRule
from firmlink.operators.sizing import (
    get_broadcast_threshold,
    is_much_larger,
    reusable,
    estimate_max_bytes,
    repartition_if_small,
)
from firmlink.session import BLOCK_ROWS
from firmlink.sinks.scratch import materialize

# Each split consumes about a third of a name, so this depth is enough to exhaust any
# name of typical length.
_MAX_DEPTH = 10

# Wider segments would not improve selectivity. Candidates are always compared in full.
_MAX_WIDTH = 32

# Approximate number of block entries per probe-side name after blocks are split.
_PROBING_ENTRIES = 64


class _SegmentPosition(NamedTuple):
    """A segment's index, width and offset within a string. A negative offset counts from the end."""

    piece: int
    width: int
    offset: int


class EditIndex:
    """A reusable edit distance index over the values of a single-column DataFrame.

    The probe side generates more than twice as many rows as the other side. Set ``probing`` if the
    index is small enough to broadcast despite this. Otherwise the query names should probe, since
    their probes into empty blocks are pruned before the shuffle. With ``reused``, the index stores
    its entries if they can be broadcast. If not, each search shuffles only the names in probed blocks.
    """

    def __init__(
        self,
        names: DataFrame,
        max_edits: int,
        probing: bool = False,
        reused: bool = False,
    ):
        if max_edits < 0:
            raise ValueError("The number of edits cannot be negative")
        (self.column,) = names.columns
        self.max_edits = max_edits
        self._is_reused = reused
        positions = _get_positions_by_length(max_edits, probing)
        rule = _build_blocking_rule("partner", positions)
        self._search_rule = _build_blocking_rule(
            "name", _get_positions_by_length(max_edits, not probing)
        )

        indexed = materialize(
            _add_parity_signature(names).toDF("partner", "partner_parity")
        )
        self._blocking = Blocking.fit(
            indexed, rule, BLOCK_ROWS.of(names.sparkSession), _MAX_DEPTH
        )
        columns = _get_comparison_columns("partner", "partner_")
        self._side = partial(self._blocking.side, indexed, rule, *columns)
        entries = self._blocking.assign(indexed, rule).select("block", *columns)
        estimated_bytes = estimate_max_bytes(indexed) * max(map(len, positions)) ** (
            len(self._blocking.divided) + 1
        )
        if reused:
            estimated_bytes = min(
                estimated_bytes,
                estimate_max_bytes(indexed) * entries.count() / max(indexed.count(), 1),
            )
        self._is_small = estimated_bytes <= get_broadcast_threshold(indexed)
        self._entries = reusable(entries) if reused and self._is_small else entries
        self._occupied = (
            None if self._is_small else self._blocking.occupied(indexed, rule)
        )

    def candidates(self, names: DataFrame) -> DataFrame:
        """Return candidate pairs of a query name and an indexed ``partner``, for each block they share."""
        if self._is_small:
            queries = self._blocking.assign(
                _add_parity_signature(names), self._search_rule
            )
            return queries.select("block", *_get_comparison_columns("name")).join(
                broadcast(self._entries), "block"
            )
        queries = materialize(_add_parity_signature(names), compact=True)
        query_side = self._blocking.side(
            queries,
            self._search_rule,
            *_get_comparison_columns("name"),
            within=self._occupied,
        )
        probed_blocks = (
            self._blocking.occupied(queries, self._search_rule, self._occupied)
            if self._is_reused
            else None
        )
        return self._blocking.join(query_side, self._side(within=probed_blocks))

    def search(self, names: DataFrame) -> DataFrame:
        """Return distinct pairs of indexed and query names within ``max_edits``, with ``name_distance``."""
        (column,) = names.columns
        # Cheap prefilter: an edit flips up to two parity bits, or flips one and changes the length by one.
        signature_distance = (
            "bit_count(parity ^ partner_parity) + abs(length - partner_length)"
        )
        edit_distance = (
            f"if(name = partner, 0, levenshtein(name, partner, {self.max_edits}))"
        )
        return (
            self.candidates(names)
            .filter(
                f"{signature_distance} <= {2 * self.max_edits} AND {edit_distance} >= 0"
            )
            .select("partner", "name")
            .distinct()
            .selectExpr("partner", "name", edit_distance)
            .toDF(self.column, column, "name_distance")
        )


def edit_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct value pairs from two single-column DataFrames within ``max_edits`` code point edits.

    Pass the side that is likely to be smaller as ``left``.
    """
    probing = is_much_larger(right, left) and estimate_max_bytes(
        left
    ) * _PROBING_ENTRIES <= get_broadcast_threshold(left)
    return EditIndex(left, max_edits, probing).search(right)


def _add_parity_signature(names: DataFrame) -> DataFrame:
    """Return distinct non-null names with a ``parity`` signature in which each character flips one bit."""
    characters = "array_remove(split(name, ''), '')"
    parity = f"aggregate({characters}, 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter)))"
    distinct_names = repartition_if_small(
        names.toDF("name").filter("name IS NOT NULL").distinct(), is_shuffled=True
    )
    # Make parity non-nullable so the join does not recompute it just for a null check.
    return distinct_names.selectExpr("name", f"coalesce({parity}, 0L) AS parity")


def _get_comparison_columns(name_col: str, prefix: str = "") -> list[Column | str]:
    return [name_col, F.length(name_col).alias(f"{prefix}length"), f"{prefix}parity"]


def _build_blocking_rule(
    name_col: str, places_by_length: list[list[_SegmentPosition]]
) -> BlockingRule:
    return BlockingRule(
        col(name_col), partial(_extract_segments, places_by_length=places_by_length)
    )


def _extract_segments(
    rows: DataFrame, places_by_length: list[list[_SegmentPosition]]
) -> DataFrame:
    """Explode ``state`` into one blocking key per segment. A position lookup table keeps generated code small."""
    position_lookup = from_json(
        lit(json.dumps(places_by_length)), "array<array<array<int>>>"
    )
    length = F.length("state")
    max_length = len(places_by_length) - 1
    positions = get(
        position_lookup, when(length > max_length, max_length).otherwise(length)
    )
    segment_index, width, offset = (f"get(place, {field})" for field in range(3))
    start = f"{offset} + if({offset} < 0, length(state), 0) + 1"
    return rows.select("*", explode_outer(positions).alias("place")).withColumns(
        {
            "key": expr(f"xxhash64({segment_index}, substr(state, {start}, {width}))"),
            "state": expr(
                f"if({width} > 0, overlay(state, '', {start}, {width}), NULL)"
            ),
        }
    )


def _get_positions_by_length(
    max_edits: int, probing: bool
) -> list[list[_SegmentPosition]]:
    """Return segment positions indexed by string length. The last entry also applies to longer strings."""
    max_length = (max_edits + 1) * _MAX_WIDTH + max_edits
    return [
        _get_segment_positions(length, max_edits, max_edits if probing else 0)
        for length in range(max_length + 1)
    ]


def _get_segment_positions(
    length: int, max_edits: int, probe_radius: int
) -> list[_SegmentPosition]:
    """Return positions where a string of ``length`` could contain a segment of a match within ``probe_radius`` edits.

    The last segment is anchored to the end of the string, so it cannot shift. A name too short to
    split has one empty segment, so it is compared with every string of similar length.
    """
    positions = set()
    for match_length in range(max(length - probe_radius, 0), length + probe_radius + 1):
        width = _get_segment_width(match_length, max_edits)
        positions.add(_SegmentPosition(max_edits, width, -width))
        for segment_index, shift in product(
            range(max_edits if width else 0), range(-probe_radius, probe_radius + 1)
        ):
            within_edit_budget = (
                abs(shift) <= segment_index
                and abs(length - match_length - shift) <= max_edits - segment_index
            )
            offset = segment_index * width + shift
            if within_edit_budget and offset + width <= length:
                positions.add(_SegmentPosition(segment_index, width, offset))
    return sorted(positions)


def _get_segment_width(length: int, max_edits: int) -> int:
    """Return the segment width, bucketed (0 to 4, then 6, 8, ...) across similar lengths to reduce probes."""
    width = min(length // (max_edits + 1), _MAX_WIDTH)
    return width if width <= 4 else width - width % 2

"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from n-gram counts.

A byte is encoded as eight binary decisions. Each decision, given the byte's earlier bits, has a tree
whose nodes are contexts of zero to ``depth`` preceding bytes. A node holds a Krichevsky-Trofimov (KT)
estimate Pe and the weighted probability Pw = (Pe + product of its children's Pw) / 2. After
training, a node gives its own estimate the weight Pe / (2 Pw) and assigns the remaining weight to
the next longer context.

An n-gram is packed into one integer: the context bytes, most recent in the highest position, followed
by the predicted byte. N-grams that share their two most recent context bytes form a subtree, which a
task processes independently. Only the top two levels, at most 65,535 nodes, are computed on the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, shiftright, struct

from firmlink.llm.blocks import (
    to_list_array,
    iter_block_ranges,
    get_bytes_and_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    iter_block_offsets,
)
from firmlink.sinks.scratch import materialize

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = 0xFF

# Depth-1 nodes are indexed by context byte and bit prefix (a leading 1, then the bits encoded so far).
_SHALLOW_NODES_SHAPE = (256, 256)

_NGRAMS_PER_BLOCK = 2**16


def iter_byte_ngrams(texts: pa.Array, depth: int) -> Iterator[pa.ListArray]:
    """Yield the packed n-gram for every byte of each text, in blocks of bounded size."""
    data, offsets = get_bytes_and_offsets(texts)
    for block_offsets in iter_block_offsets(offsets):
        start = max(block_offsets[0] - depth, 0)
        stop = block_offsets[-1]
        text_starts = offsets[(offsets >= start) & (offsets < stop)] - start
        ngrams = np.zeros((stop - start, 8), np.uint8)
        ngrams[:, 0] = shifted_bytes = data[start:stop]
        for byte_index in range(depth, 0, -1):
            shifted_bytes = np.roll(shifted_bytes, 1)
            shifted_bytes[text_starts] = _START_PADDING_BYTE
            ngrams[:, byte_index] = shifted_bytes
        yield to_list_array(
            ngrams[block_offsets[0] - start :].view("<i8").ravel(),
            block_offsets - block_offsets[0],
        )


def compute_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram ``item``, its ``total`` and the ``log10`` probability of its byte given its context.

    The input column ``marked`` is the n-gram's training count, or 0 if it only needs to be scored.
    """
    if not 2 <= depth <= 4:
        raise ValueError(
            "The depth must be 2, 3 or 4, which bounds a subtree at 256 ** 3 grams"
        )
    subtree_ngrams = collect_list(struct("item", "total", "marked")).alias("grams")
    subtrees = materialize(
        counts.groupBy(shiftright("item", 8 * (depth - 1)))
        .agg(subtree_ngrams)
        .select("grams")
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, np.prod(_SHALLOW_NODES_SHAPE)))
        for ngrams, _, train_counts in _iter_ngram_blocks(batches):
            for bit in range(8):
                roots = _compute_subtree_weights(ngrams, train_counts, depth, bit)
                for total, values in zip(
                    sums, (roots.zeros, roots.ones, roots.log_weighted)
                ):
                    np.add.at(total, roots.parents, values)
        nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nodes, *sums[:, nodes].copy()], ["node", "zeros", "ones", "log_children"]
        )

    partial_sums = subtrees.mapInArrow(
        compute_partial_sums,
        "node long, zeros double, ones double, log_children double",
    )
    node_sums = (
        partial_sums.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
    )
    top_level_probs, subtree_weights = _compute_top_level_weights(
        *(column.to_numpy() for column in node_sums.columns)
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, total_counts, train_counts in _iter_ngram_blocks(batches):
            log10_probs = np.zeros(len(ngrams))
            for bit in range(8):
                nodes = _get_shallow_node_index(ngrams, depth, bit)
                bit_values = ngrams >> bit & 1
                subtree_probs = _compute_subtree_weights(
                    ngrams, train_counts, depth, bit
                ).predictions
                log10_probs += np.log10(
                    top_level_probs[bit_values, nodes]
                    + subtree_weights[nodes] * subtree_probs
                )
            yield pa.record_batch(
                [ngrams, total_counts, log10_probs], ["item", "total", "log10"]
            )

    return subtrees.mapInArrow(predict, "item long, total long, log10 double")


class _SubtreeRoots(NamedTuple):
    """Statistics of the depth-2 nodes, and the probability of each n-gram's bit under its subtree root."""

    parents: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    predictions: np.ndarray


def _iter_ngram_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield blocks of complete subtrees as sorted n-grams, total counts and training counts."""
    for batch in batches:
        for row_range in iter_block_ranges(
            batch["grams"].value_lengths().to_numpy(), _NGRAMS_PER_BLOCK
        ):
            columns = [
                field.to_numpy()
                for field in batch["grams"][row_range].flatten().flatten()
            ]
            order = np.argsort(columns[0])
            yield [column[order] for column in columns]


def _get_bit_prefix(ngrams: np.ndarray, bit: int) -> np.ndarray:
    return (ngrams & 0xFF | 0x100) >> (bit + 1)


def _get_shallow_node_index(ngrams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    return ngrams >> 8 * depth << 8 | _get_bit_prefix(ngrams, bit)


def _compute_subtree_weights(
    ngrams: np.ndarray, train_counts: np.ndarray, depth: int, bit: int
) -> _SubtreeRoots:
    """Compute the weighted probabilities for one bit position, from the leaves up to depth 2."""
    prefixes = _get_bit_prefix(ngrams, bit)
    order = np.argsort(prefixes.astype(np.uint8), kind="stable")
    paths = (prefixes << 8 * depth | ngrams >> 8)[order]
    is_one = (ngrams[order] >> bit & 1).astype(bool)
    zeros = train_counts[order] * ~is_one
    ones = train_counts[order] * is_one
    log_weighted = None
    ngram_to_node = np.arange(len(ngrams))
    for _ in range(depth - 1):
        starts = find_run_starts(paths)
        ngram_to_node = offsets_to_parent_indices(np.append(starts, len(paths)))[
            ngram_to_node
        ]
        zeros = np.add.reduceat(zeros, starts)
        ones = np.add.reduceat(ones, starts)
        kt_probs = np.where(is_one, ones[ngram_to_node], zeros[ngram_to_node]) + 0.5
        kt_probs /= (zeros + ones + 1)[ngram_to_node]
        if log_weighted is None:
            log_weighted = _log_kt_estimate(zeros, ones)
            mixture_probs = kt_probs
        else:
            log_weighted, kt_weights = _compute_node_weights(
                zeros, ones, np.add.reduceat(log_weighted, starts)
            )
            mixture_probs += kt_weights[ngram_to_node] * (kt_probs - mixture_probs)
        paths = paths[starts] >> 8
    predictions = np.empty(len(ngrams))
    predictions[order] = mixture_probs
    return _SubtreeRoots(
        (paths & 0xFF) << 8 | paths >> 8, zeros, ones, log_weighted, predictions
    )


def _compute_top_level_weights(
    nodes: np.ndarray, *sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the top two levels' contribution to P(0) and P(1), and the remaining weight."""
    node_stats = np.zeros((3, np.prod(_SHALLOW_NODES_SHAPE)))
    node_stats[:, nodes] = sums
    counts = node_stats[:2].reshape(2, *_SHALLOW_NODES_SHAPE)
    log_children = node_stats[2].reshape(_SHALLOW_NODES_SHAPE)
    probs, remaining_weights = 0.0, 1.0
    for _ in range(2):
        log_weighted, kt_weights = _compute_node_weights(*counts, log_children)
        probs = (
            kt_weights * (counts + 0.5) / (counts.sum(axis=0) + 1)
            + (1 - kt_weights) * probs
        )
        remaining_weights = (1 - kt_weights) * remaining_weights
        counts = counts.sum(axis=1, keepdims=True)
        log_children = log_weighted.sum(axis=0, keepdims=True)
    return probs.reshape(2, -1), remaining_weights.ravel()


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log(Pw) and the mixture weight of its KT estimate."""
    log_kt = _log_kt_estimate(zeros, ones)
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - np.log(2), np.exp(log_kt - log_sum)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - np.log(np.pi)
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma to ten decimal places using Stirling's series at x + 8 and the gamma recurrence."""
    rising_factorial, x = x.copy(), x + 8
    for step in range(1, 8):
        rising_factorial *= x - step
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (x * x)) / (x * x)) / x
    return (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * np.log(2 * np.pi)
        + series
        - np.log(rising_factorial)
    )

"""Convert text blocks to flat arrays of code points, character classes, words and hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlink.llm.blocks import get_bytes_and_offsets, sizes_to_offsets

LETTER, NUMBER, OTHER, WHITE = range(4)

# Code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all ``texts`` as a flat array, along with per-text offsets."""
    joined = str(get_bytes_and_offsets(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def as_lines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words and sentences cannot span adjacent texts."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")


def classify_code_points(char_codes: np.ndarray) -> np.ndarray:
    """Classify each code point by its Unicode general category."""
    indices = char_codes.astype(np.intp)
    class_lookup = np.full(int(char_codes.max(initial=0)) + 1, OTHER, np.uint8)
    unique_codes = np.flatnonzero(np.bincount(indices))
    characters = pa.array(map(chr, unique_codes), pa.string())
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
    ):
        class_lookup[
            unique_codes[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    class_lookup[np.intersect1d(unique_codes, _WHITESPACE_CODE_POINTS)] = WHITE
    return class_lookup.take(indices)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


class SpanHashes:
    """Compute the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        weighted = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(values)))
        weighted *= values
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(weighted, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE_INVERSE), len(values))
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            self._sums.take(ends) - self._sums.take(starts)
        ) * self._inverse_powers.take(starts)
        hashes ^= hashes >> 31
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ (hashes >> 29)

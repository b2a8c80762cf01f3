"""Pre-tokenizes text for byte-level BPE without regular expressions.

A pre-token is an English contraction ('s 't 're 've 'm 'll 'd), a run of letters, numbers or other
characters with an optional leading space, or a run of whitespace. A whitespace run excludes its
last character when more text follows.

A small finite-state machine detects pre-token boundaries. Each character maps to a state transition
function. Function composition is associative, so a prefix scan computes the state at every
position in a logarithmic number of array operations.
"""

import numpy as np
import pyarrow as pa

from firmlink.llm.blocks import to_binary_array, get_bytes_and_offsets
from firmlink.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    classify_code_points,
    code_points,
)

# Input symbols beyond the four character classes, determined by lookahead: a space or other whitespace
# before a non-whitespace character, and an apostrophe starting a one- or two-letter contraction.
_LEADING_SPACE, _LAST_WHITE, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)

# Added to the symbol of a text's first character.
_TEXT_START_FLAG = 8

# Additional states; states 0-3 mean "inside a run of this character class".
_AFTER_SPACE, _BETWEEN_PIECES, _ONE_LETTER_DUE, _TWO_LETTERS_DUE = range(4, 8)
_STATES = range(8)


def _apply_transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if symbol >= _TEXT_START_FLAG:
        return _apply_transition(_BETWEEN_PIECES, symbol - _TEXT_START_FLAG)
    if symbol == LETTER and state == _TWO_LETTERS_DUE:
        return _ONE_LETTER_DUE, False
    if symbol == LETTER and state == _ONE_LETTER_DUE:
        return _BETWEEN_PIECES, False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol == WHITE:
        return WHITE, state != WHITE
    if symbol == _LEADING_SPACE:
        return _AFTER_SPACE, True
    if symbol == _LAST_WHITE:
        return _BETWEEN_PIECES, True
    if state in (OTHER, _AFTER_SPACE):
        return OTHER, False
    return (_ONE_LETTER_DUE if symbol == _SHORT_CONTRACTION else _TWO_LETTERS_DUE), True


class Pretokenizer:
    """A pre-tokenizer that precomputes all compositions of its transition functions as a lookup table."""

    def __init__(self):
        transitions = [
            [_apply_transition(state, symbol) for state in _STATES]
            for symbol in range(2 * _TEXT_START_FLAG)
        ]
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            compositions = {
                tuple(symbol_fn[state] for state in function)
                for symbol_fn in symbol_functions
            }
            functions += sorted(compositions.difference(functions))
        function_ids = {function: index for index, function in enumerate(functions)}

        self._function_of_symbol = np.array(
            [function_ids[function] for function in symbol_functions], np.uint8
        )
        self._state_after = np.array(
            [function[_BETWEEN_PIECES] for function in functions], np.uint8
        )
        self._begins_piece = np.array(
            [is_start for row in transitions for _, is_start in row]
        )
        self._composed = np.zeros((256, 256), np.uint8)
        for first in functions:
            for second in functions:
                self._composed[function_ids[first], function_ids[second]] = (
                    function_ids[tuple(second[state] for state in first)]
                )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens as byte slices, and each text's offset into that array."""
        data, byte_offsets = get_bytes_and_offsets(texts)
        symbols = _to_input_symbols(*code_points(texts))
        states = self._state_after.take(
            self._scan(self._function_of_symbol.take(symbols))
        )
        is_start = (data & 0xC0) != 0x80
        is_start[is_start.copy()] = self._begins_piece.take(
            symbols * len(_STATES) + np.roll(states, 1)
        )
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, byte_offsets
        )

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first.astype(np.uint16) << 8 | second)


def _to_input_symbols(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    symbols = classify_code_points(codepoints)
    is_nonempty = np.diff(offsets) > 0

    is_whitespace = symbols == WHITE
    is_last_whitespace = is_whitespace & ~np.roll(is_whitespace, -1)
    is_last_whitespace[offsets[1:][is_nonempty] - 1] = False
    whitespace_ends = np.flatnonzero(is_last_whitespace)
    symbols[whitespace_ends] = np.where(
        codepoints[whitespace_ends] == ord(" "), _LEADING_SPACE, _LAST_WHITE
    )

    apostrophes = np.flatnonzero(codepoints == ord("'"))
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in ("s", "t", "re", "ve", "m", "ll", "d"):
        matches_suffix = remaining_chars >= len(suffix)
        for distance, letter in enumerate(suffix, 1):
            matches_suffix &= codepoints.take(
                apostrophes + distance, mode="clip"
            ) == ord(letter)
        symbols[apostrophes[matches_suffix]] = (
            _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
        )

    symbols[offsets[:-1][is_nonempty]] += _TEXT_START_FLAG
    return symbols

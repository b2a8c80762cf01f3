"""Convert texts to templates in which typed placeholders can replace numbers, names and units.

Case, punctuation, whitespace and pronoun gender are ignored. A name is any capitalised word other
than a function word, so names are also recognised at the start of a sentence. A slot may span
several words, as in "Mary Ann" or "twenty-five". Each Chinese character is a separate token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlink.llm.blocks import (
    sizes_to_offsets,
    ranges,
    iter_block_offsets,
    iter_text_parts,
)
from firmlink.llm.characters import (
    LETTER,
    NUMBER,
    SpanHashes,
    as_lines,
    classify_code_points,
    code_points,
    find_true_runs,
)

WORD, QUANTITY, UNIT, NAME = range(4)

# Masking levels: each replaces the non-word token kinds up to its value with placeholders. CASELESS
# matches questions converted to all upper or lower case, where names cannot be detected.
VERBATIM, CASELESS, TYPED = WORD, UNIT, NAME

# English number words, units of measure, gendered pronouns (which vary with the name), and function
# words that start sentences and questions.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_SYMBOLS = "mm cm km ft yd mi mg kg lb lbs oz ml mph kph sec min hr hrs usd eur gbp percent".split()
_UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon second
    minute hour day week month year cent dollar euro rupee degree watt volt joule calorie""".split()
_UNITS = [
    *_UNIT_SYMBOLS,
    *_UNIT_NAMES,
    *(f"{name}s" for name in _UNIT_NAMES),
    "inch",
    "inches",
    "foot",
    "feet",
]
_PRONOUNS = "he she him her his hers himself herself".split()
_FUNCTION_WORDS = """after all an and are as at before but by calculate can did do does each every find for from
    given how if in is it its now of on or so suppose that the their then there these they this to was we what
    when where which while who why will with you""".split()

# Single letters that count as units only directly after a quantity.
_UNIT_LETTERS = [ord(letter) for letter in "ghlms"]

# Words in a slot are separated by one of these characters. Runs over the limit are headings or tables.
_JOINERS = [ord(char) for char in " -'’/:"]
_MAX_SLOT_TOKENS = 4

# The Unicode blocks and planes of Chinese characters.
_IDEOGRAPHS = (range(0x3400, 0xA000), range(0x20000, 0x40000))

# Token value shared by all pronouns. Lower values are reserved for placeholders.
_PRONOUN = NAME + 1


class Windows(NamedTuple):
    """Windows over a template, with their hashes and their start and end positions."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, selection: np.ndarray) -> "Windows":
        return Windows(*(column[selection] for column in self))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated positions of all windows and each window's offset into them."""
        widths = self.ends - self.starts
        return ranges(self.starts, widths), sizes_to_offsets(widths)


class Tokens:
    """A tokenised block of texts, with hashed token ``values``, token ``kinds`` and per-text ``offsets``.

    ``continues`` flags tokens that can belong to the same slot as the previous token.
    """

    def __init__(self, texts: pa.Array):
        offsets, *columns = zip(*_iter_token_parts(texts))
        self.offsets = sum(offsets)
        self.values, self.kinds, is_unit_letter, is_joined = map(
            np.concatenate, columns
        )
        after_quantity = np.setdiff1d(
            np.flatnonzero(self.kinds == QUANTITY) + 1, self.offsets
        )
        self.kinds[after_quantity[is_unit_letter[after_quantity]]] = UNIT
        self.continues = (
            is_joined & (self.kinds != WORD) & (self.kinds == np.roll(self.kinds, 1))
        )


class Template:
    """Token ``values``, ``kinds`` and ``offsets`` at a masking level, with each slot merged into one position."""

    def __init__(self, tokens: Tokens, masking_level: int):
        self.reading = masking_level
        starts, ends = find_true_runs(
            tokens.continues & (tokens.kinds <= masking_level)
        )
        is_slot = ends - starts < _MAX_SLOT_TOKENS
        slot_starts = starts[is_slot] - 1
        slot_sizes = (ends - starts)[is_slot] + 1
        self._absorbed = ranges(slot_starts + 1, slot_sizes - 1)
        self.offsets = self._places_of(tokens.offsets)
        self.values, self.kinds = np.delete(tokens.values, self._absorbed), np.delete(
            tokens.kinds, self._absorbed
        )
        slot_hashes = SpanHashes(tokens.values[ranges(slot_starts, slot_sizes)])
        slot_offsets = sizes_to_offsets(slot_sizes)
        self.values[self._places_of(slot_starts)] = slot_hashes.of(
            slot_offsets[:-1], slot_offsets[1:]
        )

    def first_tokens(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first token at each template position."""
        return positions + np.searchsorted(
            self._places_of(self._absorbed), positions, "right"
        )

    def count(
        self, windows: Windows, kinds: range | list[int] | None = None
    ) -> np.ndarray:
        """Count the positions of the given kinds in each window, defaulting to the placeholder kinds."""
        positions, offsets = windows.places()
        is_counted = np.isin(
            self.kinds[positions],
            range(QUANTITY, self.reading + 1) if kinds is None else kinds,
        )
        return np.diff(sizes_to_offsets(is_counted)[offsets])

    def hashes(self, span: slice = slice(None)) -> SpanHashes:
        """Return a hasher for windows within ``span``, with slots replaced by placeholders."""
        kinds = self.kinds[span]
        is_slot = (kinds != WORD) & (kinds <= self.reading)
        return SpanHashes(np.where(is_slot, kinds.astype(np.uint64), self.values[span]))

    def windows(self, widths: list[int]) -> Iterator[Windows]:
        """Yield all sliding windows of the given widths that fit within one text, in bounded batches."""
        for block_offsets in iter_block_offsets(self.offsets, element_bytes=2):
            hashes = self.hashes(
                slice(block_offsets[0], block_offsets[-1] + max(widths))
            )
            for width in widths:
                counts = np.maximum(
                    np.minimum(block_offsets[1:], self.offsets[1:] - width + 1)
                    - block_offsets[:-1],
                    0,
                )
                starts = ranges(block_offsets[:-1] - block_offsets[0], counts)
                yield Windows(
                    hashes.of(starts, starts + width),
                    starts + block_offsets[0],
                    starts + (block_offsets[0] + width),
                )

    def _places_of(self, token_indices: np.ndarray) -> np.ndarray:
        return token_indices - np.searchsorted(self._absorbed, token_indices)


def _iter_token_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokenise texts in parts, yielding the text offsets and, for each token, its value, its context-free
    kind, whether it may be a unit letter and whether a single joiner separates it from the previous token.
    """
    vocabularies = {WORD: _FUNCTION_WORDS, QUANTITY: _NUMBER_WORDS, UNIT: _UNITS}
    next_joined_start = -1
    for lines in map(as_lines, iter_text_parts(texts)):
        original_points, text_offsets = code_points(lines)
        points = code_points(pc.utf8_lower(lines))[0]
        classes = classify_code_points(points)
        starts, ends = _find_token_spans(points, classes)
        values = SpanHashes(points).of(starts, ends)

        is_upper = original_points != points
        kinds = np.where(
            is_upper.take(starts) & ~is_upper.take(ends - 1), NAME, WORD
        ).astype(np.int8)
        for kind, words in vocabularies.items():
            kinds[_is_in_vocabulary(values, words)] = kind
        kinds[classes.take(starts) == NUMBER] = QUANTITY
        is_pronoun = _is_in_vocabulary(values, _PRONOUNS)
        values[is_pronoun], kinds[is_pronoun] = _PRONOUN, WORD

        is_unit_letter = (ends - starts == 1) & np.isin(
            points.take(starts), _UNIT_LETTERS
        )
        joined_starts = np.append(
            next_joined_start,
            np.where(np.isin(points.take(ends), _JOINERS), ends + 1, -1),
        )
        yield np.searchsorted(
            starts, text_offsets
        ), values, kinds, is_unit_letter, starts == joined_starts[:-1]
        next_joined_start = joined_starts[-1] - (len(points) - 1)


def _find_token_spans(points: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    """Return the start and end offsets of words, numbers and Chinese characters."""
    is_letter = classes == LETTER
    is_digit = classes == NUMBER
    is_digit_separator = (
        ((points == ord(".")) | (points == ord(",")))
        & np.roll(is_digit, 1)
        & np.roll(is_digit, -1)
    )
    is_cjk = np.logical_or.reduce(
        [(points >= block.start) & (points < block.stop) for block in _IDEOGRAPHS]
    )
    ideographs = np.flatnonzero(is_letter & is_cjk)
    spans = (
        find_true_runs(is_letter & ~is_cjk),
        find_true_runs(is_digit | is_digit_separator),
        (ideographs, ideographs + 1),
    )
    return [
        np.sort(np.concatenate(boundaries), kind="stable") for boundaries in zip(*spans)
    ]


def _is_in_vocabulary(token_hashes: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    points, offsets = code_points(pa.array(vocabulary))
    vocabulary_hashes = pa.array(SpanHashes(points).of(offsets[:-1], offsets[1:]))
    return pc.is_in(pa.array(token_hashes), vocabulary_hashes).to_numpy(
        zero_copy_only=False
    )

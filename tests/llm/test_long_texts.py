"""Tests that processing long texts in chunks bounds memory use without changing results.

All texts are synthetic.
"""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm import blocks
from firmlink.llm.bpe import BpeCodec, read_ranks
from firmlink.llm.context_tree import iter_byte_ngrams
from firmlink.llm.language_id import extract_char_ngram_features
from firmlink.llm.queries import get_default_ranks_path
from firmlink.llm.simhash import _compute_fingerprints
from firmlink.llm.templates import TYPED, Template, Tokens
from firmlink.llm.toxicity import Sentences
from tests.llm.samples import LONG_TEXT

FRAGMENTS = [
    *"    \n\t\r\xa0\x85\x1c.!'。🌿İgs5",
    "ll",
    "3.5",
    "Anna",
    "Lee ",
    "two-",
    "miles",
    "wordiness",
    "公司",
]
BLOCKS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=3
)
READERS = ["tokens", "sentences", "letters", "fingerprints", "grams", "windows"]


@pytest.fixture(scope="module")
def read() -> Callable[..., list]:
    """Return a function that extracts an operator's features from a block. ``stride`` downsamples outputs that grow with the text."""
    codec = BpeCodec(read_ranks(get_default_ranks_path()))

    def extract_features(reader: str, texts: pa.Array, stride: int = 1) -> list:
        match reader:
            case "tokens":
                return [values[::stride].tolist() for values in codec.encode(texts)]
            case "sentences":
                sentences = Sentences(texts, lambda features: features % stride == 0)
                spans = np.stack(
                    [sentences.text, sentences.start, sentences.end], axis=1
                )
                return [
                    spans[::stride].tolist(),
                    sorted(zip(sentences.holders, sentences.cues)),
                ]
            case "letters":
                return extract_char_ngram_features(texts).tolist()
            case "fingerprints":
                return _compute_fingerprints(texts, 3).tolist()
            case "grams":
                chunks = [
                    chunk
                    for i, chunk in enumerate(iter_byte_ngrams(texts, 4))
                    if i % stride == 0
                ]
                return blocks.concat_list_parts(chunks).to_pylist()
            case "windows":
                window_sets = Template(Tokens(texts), TYPED).windows([2, 5])
                return sorted(
                    row
                    for windows in window_sets
                    for row in zip(*(column[::stride] for column in windows))
                )

    return extract_features


@pytest.mark.parametrize("reader", READERS)
@settings(max_examples=100, deadline=None, database=None)
@given(texts=BLOCKS, block_bytes=st.integers(1, 12))
def test_chunked_result_matches_unchunked_result(read, reader, texts, block_bytes):
    for block in (pa.array(texts, pa.string()), pa.array([" ".join(texts)])):
        expected = read(reader, block)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(blocks, "BLOCK_BYTES", block_bytes)
            assert read(reader, block) == expected


@pytest.mark.parametrize("reader", READERS)
def test_peak_memory_is_a_small_multiple_of_text_size(read, reader):
    texts = pa.array([LONG_TEXT * 14])
    read(reader, pa.array([LONG_TEXT]), stride=1_000)
    tracemalloc.start()
    try:
        read(reader, texts, stride=1_000)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 7 * texts.nbytes

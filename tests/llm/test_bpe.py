"""Tests that the BPE tokenizer matches the pretokenizer regex and tiktoken, and round-trips exactly."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm import bpe
from firmlink.llm.bpe import BpeCodec, decode_documents, encode_documents, read_ranks
from firmlink.llm.pretokenizer import Pretokenizer
from firmlink.llm.queries import get_default_ranks_path
from tests.comparing import assert_same_rows, create_df
from tests.llm.samples import EDGE_CASE_ROWS, documents

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "S",
    "re",
    "v",
    "e",
    "l",
    "ll",
    "d",
    " ",
    "  ",
    "\n",
    "\xa0",
    "1",
    "½",
    "é",
    "中",
    "!",
    "🌿",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_default_ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def encode_texts(codec: BpeCodec, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_planes(ranks, library):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 17)]
    texts = [f"a{chr(code_point)} 1{chr(code_point)}'s" for code_point in code_points]
    assert encode_texts(BpeCodec(ranks), texts) == list(
        map(library.encode_ordinary, texts)
    )


def test_encoding_handles_long_pieces_merge_ties_and_full_cache(
    ranks, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 0)
    codec = BpeCodec(ranks)
    for fragment in ("a", "ab", " ", "\n", "=", "0", "公司", "theere"):
        texts = [fragment * count for count in (*range(1, 70), 2_001)]
        assert encode_texts(codec, texts) == list(map(library.encode_ordinary, texts))


def test_edge_case_rows_round_trip_with_correct_offsets(spark, library):
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), get_default_ranks_path()),
        get_default_ranks_path(),
    )
    for row, (doc_id, text) in zip(decoded_df.collect(), EDGE_CASE_ROWS, strict=True):
        token_ids = library.encode_ordinary(text or "")
        byte_offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(token_ids)), initial=0)
        )[:-1]
        assert tuple(row) == (
            doc_id,
            len(token_ids),
            token_ids,
            byte_offsets,
            (text or "").encode(),
        )


def test_null_or_empty_token_ids_decode_to_empty_bytes(spark):
    decoded_df = decode_documents(
        create_df(spark, [(None,), ([],)], "token_ids array<int>"),
        get_default_ranks_path(),
    )
    assert_same_rows(decoded_df.select("decoded"), [(b"",), (b"",)])


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_documents(docs_df, get_default_ranks_path(), ["decoded"])
        .first()
        .decoded.decode()
        == "a�b"
    )

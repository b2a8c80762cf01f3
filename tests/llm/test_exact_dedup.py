"""Tests for exact deduplication against a brute-force reference, including hash collisions."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from firmlink.llm.exact_dedup import (
    build_chunk_manifests,
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    seniority,
)


def spaced(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = [generate_text(rng, 400) for _ in range(20)] + [
        "a b",
        "a\t\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "...",
        "..",
    ]
    duplicates = [
        rng.choice(texts).replace(" ", rng.choice([" ", "\n", " \r "]))
        for _ in range(60)
    ]
    return [*enumerate(texts + duplicates + texts[:1] * 50), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("session", "digest_bits"), [("spark", 64), ("cramped", 64), ("spark", 5)]
)
def test_groups_duplicates_by_normalized_text(request, session, digest_bits):
    groups = defaultdict(list)
    for doc_id, text in sorted(set(make_corpus()), key=lambda row: seniority(row[0])):
        groups[spaced(text)].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        documents(request.getfixturevalue(session), make_corpus()), digest_bits
    )
    assert_same_rows(result_df.drop("document", "row_count"), expected)


def test_chunking_is_lossless_size_bounded_and_stable_under_insertion(spark):
    texts = [
        LONG_TEXT,
        f"A new opening. {LONG_TEXT}",
        "🌿" * 150_000,
        "Again." * 5_000,
        "",
    ]
    chunks_by_doc = defaultdict(list)
    for row in (
        split_content_defined_chunks(documents(spark, enumerate(texts)))
        .orderBy("position")
        .collect()
    ):
        chunks_by_doc[row.document.doc_id].append(row.chunk)
    assert ["".join(chunks_by_doc[doc_id]) for doc_id in range(len(texts))] == list(
        map(spaced, texts)
    )
    assert (
        max(len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks)
        <= 2**16
    )
    assert (
        len(chunks_by_doc[0]) > 500
        and len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 3
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "a  b"),
            (3, "a  b"),
            (4, "a b"),
            (None, "a b"),
            (None, "c"),
            (6, None),
            (7, ""),
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs_df),
        documents(spark, [(3, "a  b"), (None, "c"), (6, None)]),
    )


def test_chunk_manifests_use_no_python_udfs(spark):
    plan = get_query_plan(build_chunk_manifests(documents(spark, [(1, "a")])))
    assert "Python" not in plan and "Arrow" not in plan

"""Tests for the unigram and context tree weighting (CTW) language models against textbook implementations."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from math import lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from firmlink.llm import lm_scoring
from firmlink.llm.lm_scoring import MAX_FREQUENT_ITEMS, score_texts
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, trains boolean"


def iter_bit_contexts(text: str | None, depth: int) -> Iterator[tuple[tuple, int]]:
    """Yield (leaf context, bit) pairs. A context is the byte's earlier bits, then the preceding bytes, latest first."""
    data = b"\xff" * depth + " ".join(split_words(text)).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            ((bits[:i], *reversed(data[offset - depth : offset])), int(bits[i]))
            for i in range(8)
        )


def build_context_tree_scorer(train_texts: list[str | None], depth: int):
    """Build a reference CTW scorer. A bit's probability is the ratio of the root's weighted probability with and without it."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for leaf, bit in (
        observation
        for text in train_texts
        for observation in iter_bit_contexts(text, depth)
    ):
        for length in range(1, len(leaf) + 1):
            counts[leaf[:length]][bit] += 1
            children[leaf[: length - 1]].add(leaf[:length])

    @cache
    def log_weighted_prob(
        node: tuple, leaf: tuple = (), bit: int | None = None
    ) -> float:
        zeros = counts[node][0] + (bit == 0)
        ones = counts[node][1] + (bit == 1)
        kt_log_prob = (
            lgamma(zeros + 0.5)
            + lgamma(ones + 0.5)
            - lgamma(zeros + ones + 1)
            - log(pi)
        )
        if len(node) == depth + 1:
            return kt_log_prob
        child_on_path = leaf[: len(node) + 1]
        children_log_prob = sum(
            map(log_weighted_prob, children[node] - {child_on_path})
        ) + (log_weighted_prob(child_on_path, leaf, bit) if leaf else 0)
        return np.logaddexp(kt_log_prob, children_log_prob) - log(2)

    def score(text: str | None) -> float:
        bit_log_probs = (
            log_weighted_prob(leaf[:1], leaf, bit) - log_weighted_prob(leaf[:1])
            for leaf, bit in iter_bit_contexts(text, depth)
        )
        return sum(bit_log_probs) / log(10)

    return score


@pytest.mark.parametrize(("depth", "frequent_items"), [(4, 10**6), (3, 40), (2, 0)])
def test_scores_match_reference_implementations(spark, depth, frequent_items):
    session = spark.newSession()
    rng = random.Random(depth)
    session.conf.set(MAX_FREQUENT_ITEMS.key, frequent_items)
    rows = [
        (doc_id, generate_text(rng, 30, "abcDé"), doc_id % 4 > 0)
        for doc_id in range(40)
    ]
    rows += [
        (100 + i, f"a {'é' * (15 + i % 4)}{i % 3} b {'X' * 90}", i % 5 > 1)
        for i in range(15)
    ]
    rows += [
        (*row, [True, None][i % 2])
        for i, row in enumerate(EDGE_CASE_ROWS)
        if len(row[1] or "") < 10_000
    ]

    train_texts = [text for _, text, is_train in rows if is_train]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    scorer = build_context_tree_scorer(train_texts, depth)
    expected = []
    for doc_id, text, is_train in rows:
        tokens = [*split_words(text), None]
        unigram_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                bool(is_train),
                len(tokens),
                num_known,
                counts.total(),
                unigram_score,
                scorer(text),
            )
        )

    actual = (
        score_texts(documents(session, rows, SCHEMA), col("trains"), depth)
        .drop("bits_per_byte")
        .collect()
    )
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: str(row[:5]))
            for results in (actual, expected)
        ),
        strict=True,
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-7
        )


def test_in_distribution_text_has_fewer_bits_per_byte_than_noise(spark):
    rng = random.Random(-1)
    rows = [
        (0, LONG_TEXT, True),
        (1, generate_text(rng, 300), False),
        (2, generate_text(rng, 300, "a1%qZ#x"), False),
    ]
    scored = (
        score_texts(documents(spark, rows, SCHEMA), col("trains"))
        .orderBy("doc_id")
        .collect()
    )
    assert scored[0].n_tokens == len(split_words(LONG_TEXT)) + 1
    assert scored[1].bits_per_byte < 3.6 < 8 < scored[2].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(documents(spark, [(1, "any text")]), lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )


def test_long_texts_without_whitespace_are_not_broadcast(spark, monkeypatch):
    broadcast_sizes = []
    original_cls = lm_scoring._FrequentItems
    monkeypatch.setattr(
        lm_scoring,
        "_FrequentItems",
        lambda table: broadcast_sizes.append(table.nbytes) or original_cls(table),
    )
    rows = [
        (doc_id, f"{'字' * 20_000}{doc_id % 15}", doc_id < 10) for doc_id in range(20)
    ]
    scored = (
        score_texts(documents(spark, rows, SCHEMA), col("trains"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_known for row in scored] == [2] * 10 + [1] * 5 + [2] * 5
    assert sum(broadcast_sizes) < 10_000

"""Tests that similarity joins return exactly the same pairs as a brute-force comparison."""

import random
from collections import Counter
from itertools import product
from math import log, sqrt

import pytest

from firmlink.functions.text import trigrams, words
from firmlink.operators.edit_join import EditIndex, edit_join
from firmlink.operators.overlap_join import cosine_join, jaccard_join
from firmlink.session import BLOCK_ROWS
from tests.by_hand import edit_distance
from tests.comparing import assert_same_rows, create_df, count_rows_per_partition
from tests.made_up import add_typos
from tests.traffic import measure_shuffle_rows


def make_join_inputs(spark, left, right):
    return create_df(spark, zip([*left, None]), "a string"), create_df(
        spark, zip([*right, None]), "b string"
    )


def make_similar_names(seed: int) -> tuple[list[str], list[str]]:
    """Generate short names over a small alphabet, many sharing a prefix or suffix, and variants with typos."""
    rng = random.Random(seed)

    def make_name() -> str:
        stem = "".join(rng.choices("abé🌿", k=rng.randrange(10)))
        return (
            rng.choice(["", "", "the "])
            + stem
            + rng.choice(["", " pty ltd", " works pty ltd"])
        )

    left = [make_name() for _ in range(150)]
    return left, [
        add_typos(rng.choice(left), rng.randrange(5), rng) for _ in range(250)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_join(any_session, max_edits):
    left, right = make_similar_names(max_edits)
    scored_pairs = (
        (a, b, edit_distance(a, b)) for a, b in product(set(left), set(right))
    )
    result_df = edit_join(*make_join_inputs(any_session, left, right), max_edits)
    assert result_df.columns == ["a", "b", "name_distance"]
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] <= max_edits])


@pytest.mark.parametrize("probing", [False, True])
def test_edit_index_supports_either_probe_side_at_any_name_length(any_session, probing):
    rng = random.Random(4)
    left = ["".join(rng.choices("abé🌿", k=length)) for length in range(110)]
    right = {add_typos(name, rng.randrange(4), rng) for name in left * 8}
    scored_pairs = (
        (a, b, edit_distance(a, b))
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= 2
    )
    indexed_df, query_df = make_join_inputs(any_session, left, right)
    result_df = EditIndex(indexed_df, 2, probing).search(query_df)
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] <= 2])


def test_probe_side_index_splits_blocks_without_losing_matches(cramped):
    indexed_df, query_df = make_join_inputs(cramped, *make_similar_names(7))
    assert_same_rows(
        *(
            EditIndex(indexed_df, 2, probing).search(query_df)
            for probing in (True, False)
        )
    )


@pytest.mark.parametrize("reused", [False, True])
def test_block_skewed_only_on_probe_side_is_spread_across_partitions(spark, reused):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")

    def make_names_df(num_rows: int, num_prefixed: int):
        name_expr = f"if(id < {num_prefixed}, 'welcome to', left(sha1(string(id)), 10)) || left(md5(string(id)), 20)"
        return session.range(num_rows).selectExpr(f"{name_expr} AS name")

    index = EditIndex(make_names_df(3_000, 700).toDF("indexed"), 2, reused=reused)
    partition_sizes = count_rows_per_partition(
        index.candidates(make_names_df(40_000, 20_000))
    )
    assert (
        sum(partition_sizes) > 700 * 20_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    assert index.search(make_names_df(40_000, 20_000)).count() == 700


def test_search_shuffles_only_probed_blocks_of_reused_index(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    indexed_df, query_df = (
        session.range(count).selectExpr("md5(string(id)) AS name")
        for count in (40_000, 2_000)
    )
    index = EditIndex(indexed_df.toDF("indexed"), 2, reused=True)
    # Each indexed name is in three blocks, so the whole index has 120,000 rows.
    assert (
        measure_shuffle_rows(session, tmp_path, lambda: index.search(query_df)) < 40_000
    )
    assert index.search(query_df).count() == 2_000


def test_edit_join_counts_edits_anywhere_in_long_names(spark):
    name = "".join(random.Random(0).choices("abcdef ", k=5_000))
    near_match = f"x{name[:-1]}"
    non_match = f"{name[:4_000]}xyz{name[4_003:]}"
    assert_same_rows(
        edit_join(*make_join_inputs(spark, [name], [near_match, non_match]), 2),
        [(name, near_match, 2)],
    )


def test_edit_join_rejects_negative_max_edits(spark):
    with pytest.raises(ValueError, match="negative"):
        edit_join(*make_join_inputs(spark, ["a"], ["b"]), -1)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_jaccard_join(any_session, threshold):
    def jaccard_similarity(*pair: str) -> float:
        a, b = ({text[i : i + 3] for i in range(len(text) - 2)} for text in pair)
        return len(a & b) / max(len(a | b), 1)

    left, right = make_similar_names(5)
    scored_pairs = (
        (a, b, jaccard_similarity(a, b)) for a, b in product(set(left), set(right))
    )
    result_df = jaccard_join(
        *make_join_inputs(any_session, left, right), trigrams, threshold
    )
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_jaccard_join_shuffles_names_before_splitting_blocks(spark, tmp_path):
    rng = random.Random(8)
    rare_words = [f"w{i}" for i in range(800)]
    names = [
        " ".join([*rng.sample(rare_words, 6), *"abcdefghijklmnopqrs"])
        for _ in range(50_000)
    ]
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, "250")
    left, right = make_join_inputs(session, names, names[:1_000])
    # Each name is in six oversized blocks, which puts it in 21 sub-blocks after splitting.
    assert measure_shuffle_rows(
        session, tmp_path, lambda: jaccard_join(left, right, words, 0.8)
    ) < 18 * len(names)


@pytest.mark.parametrize("threshold", [0.55, 0.8])
def test_cosine_join(any_session, threshold):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(25)]
    weights = range(1, 26)
    left, right = (
        [
            " ".join(rng.choices(vocabulary, weights, k=rng.randrange(7)))
            for _ in range(200)
        ]
        for _ in "ab"
    )
    names = {*left, *right}
    doc_frequencies = Counter(word for name in names for word in set(name.split()))

    def sum_squared_idf(*texts: str) -> float:
        shared_words = set.intersection(*(set(text.split()) for text in texts))
        return sum(
            log(len(names) / doc_frequencies[word]) ** 2 for word in shared_words
        )

    pairs = product(set(left) - {""}, set(right) - {""})
    scored_pairs = (
        (a, b, sum_squared_idf(a, b) / sqrt(sum_squared_idf(a) * sum_squared_idf(b)))
        for a, b in pairs
    )
    result_df = cosine_join(
        *make_join_inputs(any_session, left, right), words, threshold
    )
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_cosine_join_ignores_words_present_in_every_name(spark):
    assert cosine_join(
        *make_join_inputs(spark, ["ltd"], ["ltd", "ltd."]), words, 0.8
    ).isEmpty()

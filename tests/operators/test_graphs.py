"""Tests for connected components and greedy assignment on graphs that are hard to process in parallel."""

import random
from itertools import pairwise, product

import pytest

from firmlink.operators.assignment import greedy_assignment
from firmlink.operators.block_assignment import assign_with_blocks
from firmlink.operators.components import label_components
from firmlink.session import HOT_KEY_ROWS
from tests.by_hand import greedy_match
from tests.comparing import assert_same_rows, create_df


def test_labels_components_of_long_chain_star_and_isolated_nodes(any_session):
    chain, star = ([f"{prefix}{i}" for i in range(400)] for prefix in ("chain", "star"))
    random.Random(0).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((star[7], node) for node in star),
        ("loop", "loop"),
        ("alone", None),
    ]
    components = [chain, star, ["loop"], ["alone"]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    nodes = create_df(any_session, [row[:1] for row in expected], "node string")
    assert_same_rows(
        label_components(nodes, create_df(any_session, edges, "a string, b string")),
        expected,
    )


def make_random_candidates() -> list[tuple]:
    rng = random.Random(1)
    return [
        (a, b, rng.randrange(3))
        for a, b in rng.sample(list(product(range(80), range(80))), 300)
    ]


GRAPH_SHAPES = {
    "random": make_random_candidates(),
    "chain": [(step // 2, (step + 1) // 2, step) for step in range(150)],
    "block of ties": [(a, b, 0) for a, b in product(range(12), range(14))],
    "few ends with many candidates": [
        (a, b, 0) for a, b in product(range(7), range(700))
    ],
    "nothing": [],
}


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_greedy_assignment(any_session, shape):
    candidates = GRAPH_SHAPES[shape]
    actual = greedy_assignment(
        create_df(any_session, candidates, "a int, b int, cost int"), "a", "b", ["cost"]
    )
    expected = greedy_match(sorted(candidates, key=lambda row: (row[2], row)))
    assert_same_rows(actual.select("a", "b", "cost"), expected)


@pytest.mark.parametrize("seed", range(2))
def test_block_assignment_matches_greedy_on_expanded_pairs(spark, seed):
    session = spark.newSession()
    rng = random.Random(seed)
    session.conf.set(HOT_KEY_ROWS.key, 10)
    members = {a: rng.choice("xxyz") for a in range(90)}
    block_costs = {
        (block, b): rng.randrange(1, 4)
        for block in "xyz"
        for b in rng.sample(range(80 + 200 * seed), 35)
    }
    costs = {
        (a, b): cost
        for a in members
        for (block, b), cost in block_costs.items()
        if block == members[a]
    }
    direct_costs = {
        pair: rng.randint(0, costs.get(pair, 3))
        for pair in rng.sample(list(product(range(99), repeat=2)), 12)
    }
    actual = assign_with_blocks(
        create_df(
            session,
            [(*pair, cost) for pair, cost in direct_costs.items()],
            "a int, b int, cost int",
        ),
        create_df(session, members.items(), "a int, crowd string"),
        create_df(
            session,
            [(*pair, cost) for pair, cost in block_costs.items()],
            "crowd string, b int, cost int",
        ),
        "a",
        "b",
        ["cost"],
    )
    ranked = sorted(
        ((*pair, cost) for pair, cost in (costs | direct_costs).items()),
        key=lambda row: (row[2], row),
    )
    assert_same_rows(actual.select("a", "b", "cost"), greedy_match(ranked))

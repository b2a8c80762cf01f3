"""Test that reports stay fast when one name is a hot key on both sides, without generating its 400 million pairs."""

from hashlib import md5, sha256
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlink.plans.graph.groups import company_groups
from firmlink.plans.graph.sites import one_site_per_company
from firmlink.plans.models.build import check_all_models
from firmlink.plans.reports.ambiguity import match_distance_summary, name_fanout
from firmlink.plans.reports.profiles import (
    company_web_profile,
    host_profile,
    top_industries_by_state,
)
from firmlink.plans.reports.reviews import review_sample
from firmlink.sinks.scratch import new_scratch_path, scratch_scope
from tests import made_up
from tests.comparing import assert_same_rows

SIZE = 20_000
ABNS = [f"{i:011d}" for i in range(SIZE)]
HOSTS = sorted(f"s{i}.au.example" for i in range(SIZE))


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write skewed tables where every business and its site appear under both "Home" and a unique name."""
    names = [
        (i, name) for i in range(SIZE) for name in ("Home", md5(b"%d" % i).hexdigest())
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowd"),
        register_entities=[made_up.make_business_row(i, name) for i, name in names],
        web_companies=[
            made_up.page(f"s{i}", name, industry="Retail") for i, name in names
        ],
    )


EXPECTED = {
    name_fanout: [("home", SIZE, SIZE, SIZE, SIZE**2, SIZE / (SIZE + 1))],
    match_distance_summary: [
        (distance, SIZE**2 + SIZE, SIZE, 2 * SIZE, SIZE) for distance in range(3)
    ],
    host_profile: [(f"s{i}.au.example", 1, 2, 1, SIZE, True) for i in range(SIZE)],
    company_web_profile: [(abn, SIZE, SIZE, "s0.au.example", "retail") for abn in ABNS],
    company_groups: [(abn, abn, 1) for abn in ABNS],
    top_industries_by_state: [("NT", "retail", SIZE, 1)],
    one_site_per_company: [(abn, host, 0, 1) for abn, host in zip(ABNS, HOSTS)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_handles_hot_key(spark, tables, job):
    assert_same_rows(job(spark, tables), EXPECTED[job])


def test_model_checks_handle_hot_key(spark, tables):
    failed_df = check_all_models(spark, tables).filter("NOT passed")
    assert_same_rows(failed_df, [("stg_register", "abn", "unique", SIZE, False)])


def test_review_sample_hashes_all_pairs_without_materializing_them(spark, tmp_path):
    register = [made_up.make_business_row(i, "Home") for i in range(500)]
    web = [made_up.page(f"s{i}", "Home") for i in range(500)]
    pairs = [
        (business[0], "Home", page[0], "Home")
        for business, page in product(register, web)
    ]
    sampled_pairs = sorted(
        pairs, key=lambda pair: sha256("|".join(pair).lower().encode()).digest()
    )[:100]
    with scratch_scope(spark):
        actual = review_sample(
            spark,
            made_up.write_tables(
                tmp_path, register_entities=register, web_companies=web
            ),
        )
        assert_same_rows(
            actual, [(*pair, 0, len(pairs), len(pairs) / 100) for pair in sampled_pairs]
        )
        scratch_files = Path(new_scratch_path(spark)).parent.rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in scratch_files) < 5_000

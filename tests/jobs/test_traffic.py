"""Tests that unmatched pages add little shuffle volume beyond staging."""

from hashlib import md5, shake_128

import pytest

from firmlink.plans.graph.sites import one_site_per_company
from firmlink.plans.learning.linkage import unsupervised_linkage
from firmlink.plans.learning.match_model import likely_match_scores
from firmlink.plans.matching.tiers import tiered_match
from firmlink.plans.matching.titles import title_segment_match
from firmlink.plans.models.build import build_all_models, landed_files_to_presence
from firmlink.plans.reports.reviews import review_sample, reviewed_presence
from firmlink.streaming.matching import stream_likely_match
from tests import made_up
from tests.traffic import measure_shuffle_bytes, measure_shuffle_rows

BUSINESSES, PAGES = 2_000, 10_000

# Upper bound on shuffled rows per page for each job.
BUDGETS = [
    (build_all_models, 10),
    (landed_files_to_presence, 10),
    (unsupervised_linkage, 16),
    (likely_match_scores, 14),
    (tiered_match, 17),
    (reviewed_presence, 10),
    (review_sample, 10),
    (stream_likely_match, 11),
    (title_segment_match, 13),
    (one_site_per_company, 13),
]


@pytest.fixture(scope="module")
def mostly_unmatched(tmp_path_factory) -> str:
    # Synthetic names; only half of the businesses have a matching page.
    names = [md5(b"%d" % i).hexdigest()[:30] for i in range(PAGES + BUSINESSES // 2)]
    register_rows = [
        made_up.make_business_row(i, name) for i, name in enumerate(names[-BUSINESSES:])
    ]
    web_rows = [made_up.page(f"site{i}", name) for i, name in enumerate(names[:PAGES])]
    return made_up.write_tables(
        tmp_path_factory.mktemp("unmatched"),
        register_entities=register_rows,
        web_companies=web_rows,
    )


@pytest.mark.parametrize(("job", "budget"), BUDGETS)
def test_unmatched_pages_stay_within_shuffle_budget(
    spark, mostly_unmatched, tmp_path, job, budget
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    assert (
        measure_shuffle_rows(session, tmp_path, lambda: job(session, mostly_unmatched))
        / PAGES
        < budget
    )


def test_staging_does_not_shuffle_unique_pages(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    # Synthetic industry values: 1,000 pseudorandom characters each, to defeat shuffle compression.
    industries = [shake_128(b"%d" % i).hexdigest(500) for i in range(3_000)]
    web_rows = [
        made_up.page(f"site{i}", "Home", industry=text)
        for i, text in enumerate(industries)
    ]
    tables = made_up.write_tables(tmp_path, web_companies=web_rows + web_rows[:100])
    assert measure_shuffle_bytes(
        session, tmp_path, lambda: landed_files_to_presence(session, tables)
    ) < 200 * len(web_rows)

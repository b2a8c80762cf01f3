"""Test matching jobs that cannot be expressed in SQL against brute-force reference implementations."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from firmlink.plans.graph.sites import one_site_per_company
from firmlink.plans.matching.names import other_name_match
from firmlink.plans.reports.reviews import reviewed_presence
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, stated


def test_other_name_match(spark, tables):
    record_counts = Counter()
    for _, root, _ in by_hand.read_well_formed_records(tables):
        abn = by_hand.extract_register_fields(root)[0]
        names = root.iterfind("OtherEntity/NonIndividualName/NonIndividualNameText")
        if re.fullmatch("[0-9]{11}", abn):
            record_counts.update(
                {(abn, (name.text or "").strip().lower()) for name in names}
            )
    urls_by_name = defaultdict(list)
    for page in stated("stg_web", tables).to_pylist():
        urls_by_name[page["company_name_normalized"]].append(page["url"])
    expected = [
        (abn, name, url, count)
        for (abn, name), count in record_counts.items()
        for url in urls_by_name[name]
    ]
    assert_same_rows(other_name_match(spark, tables), expected)


def test_one_site_per_company(any_session, odd_tables):
    distances = defaultdict(set)
    pages = defaultdict(set)
    for pair in stated("likely_pairs", odd_tables).to_pylist():
        if pair["host"]:
            distances[pair["abn"], pair["host"]].add(pair["name_distance"])
            pages[pair["abn"], pair["host"]].add(pair["url_normalized"])
    candidates = [(*edge, min(distances[edge]), len(pages[edge])) for edge in pages]
    expected = by_hand.greedy_match(
        sorted(candidates, key=lambda row: (row[2], -row[3], row))
    )
    assert_same_rows(one_site_per_company(any_session, odd_tables), expected)


def test_latest_review_decision_overrides_match_and_published_link(
    spark, tmp_path, destination
):
    titles = {"exact": "Mulga", "near": "Mulgas", "far": "Our Shop", "doubted": "MULGA"}
    pages = {site: made_up.page(site, title) for site, title in titles.items()}
    abn, *_ = business = made_up.make_business_row(1, "Mulga")
    tables = made_up.write_tables(
        tmp_path, register_entities=[business], web_companies=pages.values()
    )

    def make_review(review_id: int, site: str, is_match: bool | None) -> tuple:
        return (
            review_id,
            abn,
            " mulga",
            pages[site][0].upper(),
            titles[site],
            is_match,
            made_up.MAY_TIMESTAMP,
        )

    def read_accepted_names() -> set[str]:
        return set(
            pq.read_table(f"{destination}/accepted_links")["company_name"].to_pylist()
        )

    made_up.add_file(
        tables,
        "match_reviews",
        [make_review(1, "far", True), make_review(2, "doubted", True)],
    )
    reviewed_presence(spark, tables, destination)
    assert read_accepted_names() == {"Mulga", "Our Shop", "MULGA"}

    made_up.add_file(
        tables,
        "match_reviews",
        [make_review(3, "doubted", False), make_review(4, "far", None)],
    )
    actual = reviewed_presence(spark, tables, destination).drop(
        "abn", "entity_name", "url"
    )
    expected = [
        ("Mulga", 0, None, "exact"),
        ("Mulgas", 1, None, "pending"),
        ("Our Shop", None, 1, "confirmed"),
        ("MULGA", 0, 3, "rejected"),
    ]
    assert_same_rows(actual, expected)
    assert read_accepted_names() == {"Mulga", "Our Shop"}

"""Tests that review sampling shuffles only a small fraction of the pairs, regardless of the number of verdicts."""

from hashlib import sha256

from firmlink.plans.reports import reviews
from tests.comparing import assert_same_rows
from tests.traffic import measure_shuffle_rows

NUM_PAIRS = 200_000


def test_shuffles_few_pairs_when_verdicts_are_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reviews, "_MAX_VERDICT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    # Synthetic pairs: every 100th has been reviewed, and a third of those have a null verdict.
    columns = (
        "'1' AS abn",
        "'A' AS entity_name",
        "string(id) AS url",
        "'B' AS company_name",
    )
    pairs_df = session.range(NUM_PAIRS).selectExpr(
        *columns, "int(if(id < 4, 2, id % 2)) AS name_distance"
    )
    verdicts_df = session.range(0, NUM_PAIRS, 100).selectExpr(
        *columns, "if(id % 3 = 1, NULL, id % 3 = 0) AS is_match"
    )

    expected = []
    for distance, pair_ids in enumerate(
        (range(4, NUM_PAIRS, 2), range(5, NUM_PAIRS, 2), range(4))
    ):
        undecided_ids = [
            pair_id for pair_id in pair_ids if pair_id % 100 or pair_id % 3 == 1
        ]
        sampled_ids = sorted(
            undecided_ids, key=lambda pair_id: sha256(b"1|a|%d|b" % pair_id).digest()
        )[:5]
        stratum = distance, len(undecided_ids), len(undecided_ids) / len(sampled_ids)
        expected += [("1", "A", str(pair_id), "B", *stratum) for pair_id in sampled_ids]

    assert_same_rows(reviews.sample_unreviewed(pairs_df, verdicts_df, 5), expected)
    assert (
        measure_shuffle_rows(
            session,
            tmp_path,
            lambda: reviews.sample_unreviewed(pairs_df, verdicts_df, 5),
        )
        < NUM_PAIRS / 20
    )

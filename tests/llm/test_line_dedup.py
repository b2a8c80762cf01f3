"""Tests for line deduplication against a brute-force reference, and for index batching, compaction and restarts."""

import random
from string import whitespace

import pytest

from firmlink.llm import line_dedup
from firmlink.llm.line_dedup import LineIndex, dedup_line_batch, dedup_lines
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.samples import EDGE_CASE_ROWS, ascii_lower, documents, seniority

LINES = [
    "Shared by many",
    " shared BY many\t\r",
    "ÉÉÉÉÉÉÉÉÉÉ",
    "éééééééééé",
    "🌿" * 9,
    "🌿" * 10,
    "short",
    "",
]


def make_corpus(num_docs: int) -> list[tuple]:
    rng = random.Random(0)
    lines = LINES + [f"line number {i}" for i in range(num_docs)]
    return [
        (doc_id, "\n".join(["In every document", *rng.choices(lines, k=6)]))
        for doc_id in range(num_docs)
    ]


def dedup_lines_brute_force(rows: list[tuple]) -> list[tuple]:
    first_doc_by_key, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda row: seniority(row[0])):
        keyed_lines = [
            (line, ascii_lower(line.strip(whitespace)))
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
            )
        )
    return expected


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("cramped", 5)])
def test_result_is_independent_of_batch_count(request, session, batches):
    rows = (
        make_corpus(60)
        + EDGE_CASE_ROWS
        + [(None, "In every document\nonly without an id")]
    )
    result_df = dedup_lines(
        documents(request.getfixturevalue(session), rows), batches=batches
    )
    assert_same_rows(result_df, dedup_lines_brute_force(rows))


def test_index_supports_reopening_compaction_and_batch_replay(spark, destination):
    rows = make_corpus(50)
    expected = dedup_lines_brute_force(rows)
    for batch_id in (0, 1, 2, 3, 4, 1):
        index, batch_slice = LineIndex(spark, destination, fan_in=2), slice(
            10 * batch_id, 10 * batch_id + 10
        )
        assert_same_rows(
            dedup_line_batch(documents(spark, rows[batch_slice]), index, batch_id),
            expected[batch_slice],
        )
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    assert len(index.merged_folders()) == 6


def test_rejects_out_of_order_batch_ids(spark):
    index = LineIndex(spark)
    docs_df = documents(spark, make_corpus(2))
    dedup_line_batch(docs_df, index, 7)
    with pytest.raises(ValueError, match="does not come after"):
        dedup_line_batch(docs_df, index, 6)


def test_index_runs_merge_with_batch_without_shuffle_or_python_udfs(spark, monkeypatch):
    plans = []
    original_write = line_dedup.write_buckets

    def capture_plan_and_write(df, *args):
        plans.append(get_query_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(line_dedup, "write_buckets", capture_plan_and_write)
    result_df = dedup_lines(documents(spark, make_corpus(20)), batches=2)
    assert "SortMergeJoin LeftAnti" in plans[-1] and "Exchange" not in plans[-1]
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_query_plan(result_df)]
    )

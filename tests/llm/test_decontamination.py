"""Benchmark items are found verbatim and re-parameterised. All questions are made up for the test."""

import random

import pytest

from firmlink.llm.decontamination import drop_contaminated, find_contamination
from firmlink.llm.documents import read_corpus
from firmlink.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
)

QUESTION_TEMPLATE = "{0} bought {3} {5} of flour and gave {4} {5} to {1}. How much flour does {2} have left after the trade?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Anna", "Tom", 12, 5, "kg")
PERTURBED_ITEM = QUESTION_TEMPLATE.format(
    "Priya", "Olu", "Priya", "1,250.5", "seven", "pounds"
)
ESSAY = generate_text(random.Random(-1), 60, "klmnopqrs")
ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, ESSAY),
    (3, "What is 12 + 7 * 3?"),
    (4, "Yes or no"),
    (5, None),
    (6, ""),
]
ITEMS.append((7, "Sort these values: " + " ".join(map(str, range(30, 0, -1)))))

WORD_PROBLEM_TEMPLATE = (
    "{0} drove {1} from {2} with {3} dog. When will {0} and {3} dog reach {4}?"
)
CHINESE_ITEM = "一个水池有两根进水管同时打开需要多少时间才能注满"
ITEMS += [
    (
        8,
        WORD_PROBLEM_TEMPLATE.format(
            "Mary Ann", "twenty-five miles", "Perth", "her", "Alice Springs"
        ),
    ),
    (9, CHINESE_ITEM),
]

CASES = {
    "verbatim": (f"Some words before, {BENCHMARK_ITEM} and after.", [1]),
    "other parameters": (PERTURBED_ITEM, [1]),
    "other case and spacing": (BENCHMARK_ITEM.upper().replace(" ", " |\n"), [1]),
    "every word capitalised": (BENCHMARK_ITEM.title(), [1]),
    "lower case and other numbers": (
        BENCHMARK_ITEM.lower().replace("12", "40").replace("5", "9"),
        [1],
    ),
    "at the end of a long text": (f"{LONG_TEXT} {PERTURBED_ITEM}", [1]),
    "two items": (f"{ESSAY} {BENCHMARK_ITEM}", [1, 2]),
    "a long excerpt": (" ".join(ESSAY.split()[20:35]), [2]),
    "an inserted word": (
        " ".join([*ESSAY.split()[:9], "indeed", *ESSAY.split()[9:18]]),
        [2],
    ),
    "a short item": ("So what is 12 + 7 * 3, then?", [3]),
    "a copy but for one of a name's places": (
        BENCHMARK_ITEM.replace("Tom", "Olu", 1),
        [1],
    ),
    "slots of other lengths": (
        WORD_PROBLEM_TEMPLATE.format("Olu", "8 km", "Port Hedland", "his", "Darwin"),
        [8],
    ),
    "long names in lower case": (
        WORD_PROBLEM_TEMPLATE.format(
            "Mary Ann", "8 km", "Perth", "her", "Alice Springs"
        ).lower(),
        [8],
    ),
    "a script without spaces": (f"今天的题目是{CHINESE_ITEM}请大家回答", [9]),
    "a short phrase without spaces": (f"今天的题目是{CHINESE_ITEM[:10]}请大家回答", []),
    "one long name becomes two": (
        QUESTION_TEMPLATE.format("Li Wei", "Olu", "Li Na", "forty-two", 9, "grams"),
        [],
    ),
    "a table of other numbers": (" ".join(map(str, range(500))), []),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Priya", "Olu", "Marek", 40, 9, "grams"),
        [],
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Priya", "Priya", "Priya", 40, 9, "grams"),
        [],
    ),
    "a common phrase": (" ".join(ESSAY.split()[20:29]), []),
    "hardly anything but slots": ("What is 1 + 2 * 9?", []),
    "too general an item": ("Yes or no", []),
    "the same words in another order": (" ".join(reversed(BENCHMARK_ITEM.split())), []),
}


def benchmark(spark, items=ITEMS):
    return documents(spark, items, "item_id long, text string")


@pytest.fixture(scope="module", params=["spark", "cramped"])
def verdicts(request):
    spark = request.getfixturevalue(request.param)
    docs_df = documents(spark, enumerate(text for text, _ in CASES.values()))
    return dict(
        zip(
            CASES,
            find_contamination(docs_df, benchmark(spark)).orderBy("doc_id").collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_benchmark_items(verdicts, case):
    assert (verdicts[case].item_ids, verdicts[case].contaminated) == (
        CASES[case][1],
        bool(CASES[case][1]),
    )


def test_changed_tokens_are_counted(verdicts):
    matches = [
        verdicts[case].matches[0]
        for case in ("verbatim", "other parameters", "slots of other lengths")
    ]
    assert [(match.share, match.changed_tokens) for match in matches] == [
        (1, 0),
        (1, 7),
        (1, 10),
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_tables):
    def read_normalized_texts(table: str) -> dict:
        rows = read_corpus(spark, medium_tables, table).collect()
        return {row[0]: " ".join(split_words(row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert_same_rows(
        benchmark_contamination(spark, medium_tables).select("doc_id", "contaminated"),
        expected,
    )


def test_drops_all_contaminated_rows_and_keeps_edge_case_rows(spark):
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS
        + [(None, BENCHMARK_ITEM), (7, PERTURBED_ITEM), (7, PERTURBED_ITEM)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark(spark, [(None, BENCHMARK_ITEM)])),
        documents(spark, EDGE_CASE_ROWS),
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )

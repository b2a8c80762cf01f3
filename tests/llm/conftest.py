"""Corpus directory fixtures that supplement the provided datasets."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write an edge-case corpus with unique IDs and nulls in all other columns."""
    rows = [row for row in dict(EDGE_CASE_ROWS).items() if row[0] is not None]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(*row, ["en", None, "fr"][i % 3]) for i, row in enumerate(rows)],
        labels=[
            (doc_id, None, [0, 1, None][i % 3]) for i, (doc_id, _) in enumerate(rows)
        ],
        benchmark=[(1, None), (None, "a row that comes twice"), (2, "")],
        pages=[(doc_id, None, text) for doc_id, text in rows],
    )

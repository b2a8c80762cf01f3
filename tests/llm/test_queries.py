"""Tests that each query returns one row per input row and matches its SQL equivalent, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlink.catalog import discover_jobs
from firmlink.cli import main
from firmlink.llm import queries
from firmlink.sources.tables import table_path
from firmlink.statements import build_query, statement_files
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    assert_scalable,
    get_query_plan,
)

pytestmark = pytest.mark.filterwarnings("ignore:.*pseudonymSecret")

LEADING_COLUMNS = {
    queries.line_dedup: "doc_id n_lines n_dropped kept_sha256",
    queries.bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.language_predictions: "doc_id held_out lang_pred score",
    queries.exact_dedup: "doc_id keep_id group_size kept text_sha256",
    queries.benchmark_contamination: "doc_id contaminated item_ids",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.simhash_components: "doc_id fingerprint component_id",
    queries.warc_round_trip: "page_id payload_bytes payload_digest record_type",
    queries.pii_pseudonyms: "doc_id",
}


@pytest.fixture(scope="module", params=["medium_tables", "odd_corpus", "empty_corpus"])
def outcomes(request, spark):
    """Yield the data directory and a future of each query's result and plan. These small jobs run best concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result = query(spark, data_dir)
        return result.toArrow(), get_query_plan(result)

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query) for query in LEADING_COLUMNS
        }


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_output_and_plan(outcomes, query):
    data_dir, futures = outcomes
    (actual, plan), columns = futures[query].result(), LEADING_COLUMNS[query].split()
    table = "pages" if "page_id" in columns else "documents"
    assert actual.column_names[: len(columns)] == columns
    assert not any(actual[name].null_count for name in columns)
    assert_same_rows(
        actual.select(columns[:1]),
        pq.read_table(table_path(data_dir, table), columns=columns[:1]),
    )
    assert_scalable(plan)

    if query.__name__ in statement_files():
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
        )
        assert_same_table(actual, pa.table(connection.sql(build_query(query.__name__))))


@pytest.mark.usefixtures("spark")
def test_every_query_is_a_cli_command(small_tables, tmp_path):
    assert set(discover_jobs(queries).values()) == LEADING_COLUMNS.keys()
    main(
        ["bpe_round_trip", small_tables, "--output", str(tmp_path / "tokens")],
        discover_jobs(queries),
    )
    assert pq.read_table(tmp_path / "tokens").num_rows == 200

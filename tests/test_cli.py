"""Tests for the CLI, run in the shared test Spark session."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from firmlink.catalog import jobs
from firmlink.cli import build_parser, main
from tests import made_up


@pytest.mark.usefixtures("spark")
def test_commands_chain_through_shared_destination(tmp_path, destination):
    pages = [
        made_up.page("a", "Mulga"),
        made_up.page("b", "Mulgar"),
        made_up.page("c", "Mulgars"),
    ]
    register_rows = [made_up.make_business_row(1, "Mulga")]
    data_dir = made_up.write_tables(
        tmp_path, register_entities=register_rows, web_companies=pages
    )
    main(["landed_files_to_presence", data_dir, "--destination", destination])
    main(["build_all_models", destination, "--destination", destination])
    main(
        [
            "best_match_per_page",
            destination,
            "--max-edits",
            "1",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    outcomes = pq.read_table(tmp_path / "report").sort_by("url")["outcome"]
    assert outcomes.to_pylist() == ["matched", "matched", "unmatched"]


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        "stg_register in --no-ignore-case --run-time 2026-02-03".split()
    )
    assert options.ignore_case is False
    assert options.run_time == datetime(2026, 2, 3)


def test_run_time_defaults_to_now():
    assert (
        datetime.now()
        <= build_parser().parse_args(["stg_web", "in"]).run_time
        <= datetime.now()
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs())

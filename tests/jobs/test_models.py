"""Tests for building, persisting and validating the models."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from firmlink.defaults import RUN_TIME
from firmlink.operators.checks import ConstraintViolation
from firmlink.plans.matching.names import core_name_match
from firmlink.plans.matching.tiers import tiered_match
from firmlink.plans.models.build import (
    DERIVED_MODELS,
    build_all_models,
    check_all_models,
    landed_files_to_presence,
)
from firmlink.plans.models.column_tests import run_tests_from_stages
from firmlink.plans.models.dimensions import dim_companies, fact_company_presence
from firmlink.plans.models.publication import build_catalogue
from firmlink.plans.models.staging import Stages, stg_register, stg_web
from firmlink.plans.models.typed import (
    publish_with_constraints,
    register_constraints,
    register_typed_load,
)
from firmlink.plans.reports.coverage import presence_coverage
from firmlink.plans.reports.profiles import host_profile
from firmlink.sinks.tables import Warehouse
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, assert_scalable, stated
from tests.traffic import measure_shuffle_rows


def test_downstream_jobs_read_persisted_models(spark, odd_tables, destination):
    build_all_models(spark, odd_tables, destination)
    for job in (
        check_all_models,
        dim_companies,
        host_profile,
        presence_coverage,
        tiered_match,
    ):
        assert_same_rows(job(spark, destination), stated(job.__name__, odd_tables))


def test_persisted_staging_tables_are_reused_unless_stale(spark, tmp_path, destination):
    tables = made_up.write_tables(
        tmp_path, register_entities=[made_up.make_business_row(1, "Mulga")]
    )
    made_up.add_file(tables, "web_companies", [made_up.page("a", "Mulga")])
    for output_dir in (destination, tables):
        build_all_models(spark, tables, output_dir)
        assert (
            "/stg_web/" in Stages.read(spark, output_dir, RUN_TIME).web.inputFiles()[0]
        )
        assert dim_companies(spark, output_dir, run_time=datetime(2000, 1, 1)).isEmpty()
    made_up.add_file(tables, "web_companies", [made_up.page("b", "Mulga")])
    assert dim_companies(spark, tables).count() == 2


def test_column_tests_fail_on_injected_invalid_values(spark, tmp_path):
    register_rows = [
        made_up.make_business_row(1, "Mulga"),
        made_up.make_business_row(2, "Mulga", status="CAN"),
        made_up.make_business_row(3, "Karri"),
    ]
    web_rows = [made_up.page(site, "Mulga") for site in "abc"]
    tables = made_up.write_tables(
        tmp_path, register_entities=register_rows, web_companies=web_rows
    )
    # Inject synthetic invalid values after staging, which would otherwise filter them out.
    invalid_register_df = stg_register(spark, tables).replace(
        {register_rows[0][0]: None, "Karri": None, "CAN": "OFF"}
    )
    invalid_web_df = stg_web(spark, tables).replace(
        {web_rows[0][0]: None}, subset="url"
    )
    expected = [
        ("stg_web", "url", "not_null", 1),
        ("stg_register", "abn", "not_null", 1),
        ("stg_register", "entity_name", "not_null", 1),
        ("stg_register", "entity_status", "accepted_values", 1),
        *(
            (model, "abn", "not_null", 3)
            for model in ("dim_companies", "fact_company_presence")
        ),
        *(
            (model, "url", "not_null", 2)
            for model in ("dim_companies", "fact_company_presence")
        ),
    ]
    result_df = run_tests_from_stages(invalid_register_df, invalid_web_df, RUN_TIME)
    assert_same_rows(result_df.filter("NOT passed").drop("passed"), expected)


def test_every_pipeline_step_has_a_scalable_plan(cramped, odd_tables, written_plans):
    landed_files_to_presence(cramped, odd_tables)
    assert len(written_plans) > 15
    for plan in written_plans:
        assert_scalable(plan)
        assert "BatchEvalPython" not in plan


def test_catalogue_shuffles_each_value_once_across_columns(
    spark, tmp_path, destination
):
    columns = [f"if(id < {i}, NULL, id) AS c{i}" for i in range(70)]
    spark.range(0, 1_000, 1, 1).selectExpr(*columns).write.parquet(destination)
    catalogue_df = build_catalogue(spark, {"wide": destination})
    assert_same_rows(
        catalogue_df,
        [("wide", f"c{i}", i + 1, "bigint", 1_000, i, 1_000 - i) for i in range(70)],
    )
    assert measure_shuffle_rows(spark, tmp_path, lambda: catalogue_df) < 3_000


def test_pipeline_builds_models_from_existing_and_newly_landed_rows(
    spark, odd_tables, destination, tmp_path, run_until
):
    run_until(
        "stg_web", lambda: landed_files_to_presence(spark, odd_tables, destination)
    )
    fact_df = landed_files_to_presence(spark, odd_tables, destination)

    new_rows = {
        "web_companies": by_hand.expected_pages(odd_tables),
        "register_entities": by_hand.expected_businesses(odd_tables),
    }
    raw_rows = {
        name: by_hand.read_rows(odd_tables, name) + [(*row, RUN_TIME) for row in rows]
        for name, rows in new_rows.items()
    }
    combined_tables = made_up.write_tables(tmp_path / "enlarged", **raw_rows)
    warehouse = Warehouse(spark, destination)
    assert_same_rows(fact_df, stated("fact_company_presence", combined_tables))
    assert_same_rows(
        warehouse["model_tests"].read(), stated("check_all_models", combined_tables)
    )
    assert set(DERIVED_MODELS) <= set(warehouse.names())


def test_run_time_determines_which_registrations_have_started(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path,
        register_entities=[made_up.make_business_row(1, "Mulga")],
        web_companies=[made_up.page("a", "Mulga")],
    )
    before_start = datetime(2001, 2, 2, 23)
    start_date = datetime(2001, 2, 3)
    assert core_name_match(spark, tables, before_start).isEmpty()
    fact_df = fact_company_presence(spark, tables, run_time=start_date)
    assert_same_rows(
        fact_df.select("abr_ingested_at", "web_ingested_at"), [(start_date, start_date)]
    )


def test_case_sensitive_entity_types_match_only_lowercase_entries(spark, odd_tables):
    staged_df = stg_register(spark, odd_tables, ignore_case=False).filter(
        "NOT needs_verification"
    )
    assert_same_rows(staged_df.select("entity_type").distinct(), [("fund",), (None,)])


def test_constraint_violation_leaves_published_table_unchanged(
    spark, odd_tables, destination
):
    published_df = register_typed_load(spark, odd_tables, destination)
    table = Warehouse(spark, destination)["register_typed"]
    invalid_df = (
        published_df.union(published_df)
        .drop("auto_id")
        .replace("CAN", "OFF", "entity_status")
    )
    with pytest.raises(ConstraintViolation, match="unique_key.*status_check"):
        publish_with_constraints(invalid_df, register_constraints(RUN_TIME), table)
    assert_same_rows(table.read(), published_df)

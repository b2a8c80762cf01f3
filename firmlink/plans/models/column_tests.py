"""Column-level data quality tests for the models. Failures are reported without dropping rows."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from firmlink.functions.rules import STATUSES
from firmlink.operators.checks import (
    Check,
    accepted_values,
    not_null,
    run_checks,
    unique,
)
from firmlink.operators.sizing import reusable
from firmlink.plans.models.dimensions import (
    build_company_dimension,
    build_presence_fact,
)
from firmlink.plans.models.staging import Stages
from firmlink.session import run_concurrently

_PAIR_MODELS = ("dim_companies", "fact_company_presence")


def get_model_tests() -> dict[str, list[Check]]:
    """Return the declared tests, keyed by model name."""

    def not_null_checks(*columns: str) -> list[Check]:
        return [not_null(column) for column in columns]

    return {
        "stg_web": not_null_checks(
            "auto_id",
            "url",
            "company_name",
            "url_normalized",
            "company_name_normalized",
        ),
        "stg_register": [
            *not_null_checks("auto_id", "abn", "entity_name", "entity_postcode"),
            unique("abn"),
            accepted_values("entity_status", STATUSES),
        ],
        "dim_companies": not_null_checks("abn", "entity_name", "url"),
        "fact_company_presence": not_null_checks("abn", "url"),
    }


def run_model_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all declared tests and return one result row per test."""
    results = (
        run_checks(models[model], checks).withColumn("model", lit(model))
        for model, checks in get_model_tests().items()
    )
    return reduce(DataFrame.union, results).select(
        "model",
        "column_name",
        col("check_name").alias("test_name"),
        "failures",
        "passed",
    )


def run_tests_from_stages(
    stg_register: DataFrame, stg_web: DataFrame, run_time: datetime
) -> DataFrame:
    """Run :func:`run_model_tests`, building only the dimension and fact rows that could fail.

    Their tests count nulls in columns that pass through the join unchanged. Only pairs with such a
    null on either side are therefore built, once for both models, regardless of name frequency.
    """
    tests = get_model_tests()
    tested_columns = {
        column
        for model in _PAIR_MODELS
        for check in tests[model]
        for column in check.columns
    }

    def has_null(df: DataFrame) -> Column:
        return reduce(
            or_,
            (col(name).isNull() for name in tested_columns.intersection(df.columns)),
        )

    spark, (register, web) = stg_web.sparkSession, Stages.from_models(
        stg_register, stg_web
    )
    register_with_nulls = register.filter(has_null(register))
    web_with_nulls = web.filter(has_null(web))
    if all(
        run_concurrently(spark, register_with_nulls.isEmpty, web_with_nulls.isEmpty)
    ):
        dimension = fact = spark.range(0).select(
            *(lit("").alias(name) for name in tested_columns)
        )
    else:
        join_inputs = Stages(register_with_nulls, web), Stages(
            register.filter(~has_null(register)), web_with_nulls
        )
        dimension = reusable(
            DataFrame.union(
                *(build_company_dimension(stages, run_time) for stages in join_inputs)
            )
        )
        fact = build_presence_fact(dimension)
    models = {"stg_register": stg_register, "stg_web": stg_web}
    return run_model_tests(models | dict(zip(_PAIR_MODELS, (dimension, fact))))

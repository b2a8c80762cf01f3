"""Audits of the raw tables: constraints, entity types and column profiles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, try_divide, when

from firmlink.defaults import RUN_TIME
from firmlink.functions.text import normalized
from firmlink.functions.times import truncate_to_month
from firmlink.operators.checks import run_checks
from firmlink.plans.models.staging import needs_verification
from firmlink.plans.models.typed import register_constraints, web_constraints
from firmlink.schemas import REGISTER_FIELDS, WEB_FIELDS
from firmlink.sources.tables import read_table


def union_by_source(web: DataFrame, register: DataFrame) -> DataFrame:
    """Union the web and register reports, with a leading ``raw_table`` column identifying the source."""
    return web.select(lit("web").alias("raw_table"), "*").unionByName(
        register.select(lit("register").alias("raw_table"), "*")
    )


def raw_constraint_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the raw rows that violate each constraint of the typed staging tables."""
    web = read_table(spark, data_dir, "web_companies").withColumns(
        {f"{name}_normalized": normalized(name) for name in ("url", "company_name")}
    )
    register = read_table(spark, data_dir, "register_entities").withColumn(
        "entity_name_normalized", normalized("entity_name")
    )
    check_results = union_by_source(
        run_checks(web, web_constraints()),
        run_checks(register, register_constraints(run_time)),
    )
    return check_results.drop("column_name").withColumnsRenamed(
        {"check_name": "rule_name", "failures": "violations"}
    )


def entity_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity type in the register or lookup table, with its row count and whether it is known."""
    entity_type = col("entity_type")
    type_name = col("type_name")
    register_types = read_table(spark, data_dir, "register_entities").select(
        normalized(entity_type).alias("entity_type"), lit(None).alias("type_name")
    )
    known_types = read_table(spark, data_dir, "entity_types").select(
        normalized(type_name), type_name
    )

    def any_row_matches(condition: Column) -> Column:
        return when(entity_type.isNotNull(), count_if(condition) > 0)

    return (
        register_types.union(known_types)
        .groupBy(entity_type)
        .agg(
            count_if(type_name.isNull()).alias("row_count"),
            any_row_matches(type_name.isNotNull()).alias("known_ignoring_case"),
            any_row_matches(type_name == entity_type).alias("known_as_written"),
        )
        .select("*", needs_verification("known_ignoring_case"))
    )


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count and length statistics per string column and load month in a single scan."""
    unpivoted = raw.withColumn("load_month", truncate_to_month("ingested_at")).unpivot(
        "load_month", list(columns), "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "load_month", "value").agg(
        count("*").alias("copies")
    )
    frequency = col("copies")
    length = F.length("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return value_counts.groupBy("column_name", "load_month").agg(
        F.sum(frequency).alias("row_count"),
        count_rows_where(length.isNull()).alias("null_count"),
        count_rows_where(trim("value") == "").alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max(length).alias("max_length"),
        try_divide(
            F.sum(length * frequency), count_rows_where(length.isNotNull())
        ).alias("mean_length"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw string column by load month to help detect bad loads."""
    return union_by_source(
        profile_columns(read_table(spark, data_dir, "web_companies"), WEB_FIELDS),
        profile_columns(
            read_table(spark, data_dir, "register_entities"), REGISTER_FIELDS
        ),
    )

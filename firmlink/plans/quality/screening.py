"""Validate raw rows against the staging rules and quarantine those that fail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from firmlink.defaults import RUN_TIME
from firmlink.functions.rules import (
    Rules,
    failed_rules,
    fails_any_rule,
    register_rules,
    web_rules,
)
from firmlink.plans.models.staging import with_known_type_flag
from firmlink.schemas import RAW_TABLES, WEB_FIELDS
from firmlink.session import run_concurrently
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.tables import read_table


def web_validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw web rows with one flag per staging rule and an overall ``is_kept`` flag."""
    rules = web_rules()
    flagged = (
        read_table(spark, data_dir, "web_companies")
        .select(*WEB_FIELDS)
        .withColumns(rules)
    )
    return _with_kept_flag(flagged, rules)


def register_validation_flags(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the raw register rows with per-rule flags, ``is_known_entity_type`` and ``is_kept``."""
    rules = register_rules(run_time)
    raw = read_table(spark, data_dir, "register_entities")
    flagged = raw.drop("entity_address", "entity_state", "ingested_at").withColumns(
        rules
    )
    return _with_kept_flag(
        with_known_type_flag(flagged, read_table(spark, data_dir, "entity_types")),
        rules,
    )


def _with_kept_flag(flagged: DataFrame, rules: Rules) -> DataFrame:
    return flagged.withColumn(
        "is_kept", ~fails_any_rule({name: col(name) for name in rules})
    )


def validate_and_quarantine(raw: DataFrame, rules: Rules, table: Table) -> DataFrame:
    """Write each row with its ``failed_rules`` to the ``accepted`` or ``quarantine`` partition.

    A single write covers both partitions, so an interrupted run cannot leave a row in neither or both.
    """
    outcome = when(col("failed_rules") == "", "accepted").otherwise("quarantine")
    flagged = raw.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "outcome", outcome
    )
    return table.replace(flagged, partition_by=["outcome"])


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Split both raw tables into accepted and quarantined rows, and count rows per set of failed rules."""
    warehouse = Warehouse(spark, destination)

    def quarantine_and_count(source: str, rules: Rules) -> DataFrame:
        raw = read_table(spark, data_dir, RAW_TABLES[source])
        screened = validate_and_quarantine(raw, rules, warehouse[f"{source}_screened"])
        grouped = screened.groupBy(lit(source).alias("raw_table"), "failed_rules")
        return grouped.agg(count("*").alias("row_count"))

    web_counts, register_counts = run_concurrently(
        spark,
        lambda: quarantine_and_count("web", web_rules()),
        lambda: quarantine_and_count("register", register_rules(run_time)),
    )
    return web_counts.union(register_counts)

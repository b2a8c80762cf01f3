"""Typed staging tables with generated columns, defaults and constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from firmlink.defaults import RUN_TIME
from firmlink.functions.rules import POSTCODE_LENGTH, STATUSES
from firmlink.functions.times import timestamp_literal, written_date
from firmlink.operators.checks import (
    Check,
    RowCheck,
    enforce_checks,
    not_null,
    unique_key,
)
from firmlink.operators.ranking import with_row_numbers
from firmlink.plans.models.staging import (
    NAME,
    needs_verification,
    register_survivors,
    web_survivors,
    with_known_type_flag,
)
from firmlink.schemas import REGISTER_FIELDS, WEB_FIELDS
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.tables import read_table


def web_constraints() -> list[Check]:
    """Return the typed web table's constraints, excluding the primary key."""
    return [
        *_not_null_checks("url", "company_name"),
        unique_key("url_normalized", "company_name_normalized"),
    ]


def register_constraints(run_time: datetime) -> list[Check]:
    """Return the typed register table's constraints, excluding the primary key.

    The start date may be a date or, in raw rows, an unparsed date string.
    """
    start_date = col("entity_start_date")
    has_started = written_date(start_date.cast("string")) <= timestamp_literal(
        run_time
    ).cast("date")
    return [
        *_not_null_checks("abn", "entity_name", "entity_start_date"),
        RowCheck(
            "status_check", ("entity_status",), col("entity_status").isin(*STATUSES)
        ),
        RowCheck(
            "postcode_check",
            ("entity_postcode",),
            length("entity_postcode") == POSTCODE_LENGTH,
        ),
        RowCheck(
            "start_date_check",
            ("entity_start_date",),
            start_date.isNull() | has_started.eqNullSafe(True),
        ),
        unique_key("abn", "entity_name_normalized"),
    ]


def publish_with_constraints(
    df: DataFrame, constraints: Sequence[Check], table: Table
) -> DataFrame:
    """Add row IDs and overwrite ``table``. On a constraint violation, raise and leave it unchanged."""
    numbered = with_row_numbers(df, "auto_id")
    enforce_checks(
        numbered,
        [
            *_not_null_checks("auto_id"),
            unique_key("auto_id", name="primary_key"),
            *constraints,
        ],
    )
    return table.replace(numbered)


def register_typed_load(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the staged register rows as ``register_typed`` if they satisfy its constraints."""
    deduplicated = register_survivors(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    staged = (
        with_known_type_flag(deduplicated, read_table(spark, data_dir, "entity_types"))
        .withColumn("entity_start_date", written_date(col("entity_start_date")))
        .select(
            *REGISTER_FIELDS,
            _ingested_at_or_default(run_time),
            needs_verification(),
            col(NAME).alias("entity_name_normalized"),
        )
    )
    table = Warehouse(spark, destination)["register_typed"]
    return publish_with_constraints(staged, register_constraints(run_time), table)


def web_typed_load(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the staged web rows as ``web_typed`` if they satisfy its constraints."""
    staged = web_survivors(read_table(spark, data_dir, "web_companies")).select(
        *WEB_FIELDS,
        _ingested_at_or_default(run_time),
        "url_normalized",
        col(NAME).alias("company_name_normalized"),
    )
    return publish_with_constraints(
        staged, web_constraints(), Warehouse(spark, destination)["web_typed"]
    )


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column, f"{column}_not_null") for column in columns]


def _ingested_at_or_default(default: datetime) -> Column:
    return coalesce("ingested_at", timestamp_literal(default)).alias("ingested_at")

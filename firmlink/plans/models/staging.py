"""Staging models: validate, deduplicate and normalize the raw rows, then assign row IDs."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when

from firmlink.defaults import RUN_TIME
from firmlink.functions.rules import passes_all_rules, register_rules, web_rules
from firmlink.functions.text import normalized
from firmlink.functions.times import timestamp_literal
from firmlink.functions.urls import host
from firmlink.operators.dedup import (
    Deduplicator,
    keep_greatest,
    keep_smallest,
    sift_smallest,
)
from firmlink.operators.ranking import with_row_numbers
from firmlink.operators.sizing import make_all_reusable
from firmlink.operators.skew import skew_join
from firmlink.schemas import RAW_TABLES, REGISTER_FIELDS, WEB_FIELDS
from firmlink.sinks.tables import Warehouse
from firmlink.sources.tables import read_table, get_table_version

NAME = "name_normalized"
WEB_KEY = ("url_normalized", NAME)
REGISTER_KEY = ("abn", NAME)

# Deduplication keeps the first row per key, in ascending order of these columns.
WEB_ORDER = ("ingested_at", *WEB_FIELDS)
REGISTER_ORDER = ("ingested_at", *REGISTER_FIELDS)


def filter_valid_web(raw: DataFrame) -> DataFrame:
    """Keep the raw web rows that pass all rules, adding ``url_normalized`` and ``name_normalized``."""
    key_columns = {
        "url_normalized": normalized("url"),
        NAME: normalized("company_name"),
    }
    return raw.filter(passes_all_rules(web_rules())).withColumns(key_columns)


def filter_valid_register(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Keep the raw register rows that pass all rules, adding ``name_normalized``."""
    return raw.filter(passes_all_rules(register_rules(run_time))).withColumn(
        NAME, normalized("entity_name")
    )


def web_survivors(
    raw: DataFrame, deduplicate: Deduplicator = keep_smallest
) -> DataFrame:
    """Return the earliest valid row per URL and title, cleaned, with its original ``ingested_at``."""
    return clean_web(deduplicate(filter_valid_web(raw), WEB_KEY, WEB_ORDER))


def register_survivors(
    raw: DataFrame, run_time: datetime, deduplicate: Deduplicator = keep_smallest
) -> DataFrame:
    """Return the earliest valid row per ABN and name, cleaned, with its original ``ingested_at``."""
    return clean_register(
        deduplicate(filter_valid_register(raw, run_time), REGISTER_KEY, REGISTER_ORDER)
    )


def clean_web(df: DataFrame) -> DataFrame:
    return df.withColumns({name: trim(name) for name in ("company_name", "industry")})


def clean_register(df: DataFrame) -> DataFrame:
    trimmed_columns = {
        name: trim(name) for name in ("entity_name", "entity_address", "entity_state")
    }
    return df.withColumns(trimmed_columns | {"entity_type": normalized("entity_type")})


def get_model_versions(
    spark: SparkSession, data_dir: str, run_time: datetime, *models: str
) -> dict[str, str]:
    """Return a version label identifying the current inputs of each raw or staging model."""

    def get_version(model: str) -> str:
        source_version = get_table_version(
            spark, data_dir, RAW_TABLES[model.partition("_")[2]]
        )
        return (
            f"{source_version}.{run_time.date()}"
            if model == "stg_register"
            else source_version
        )

    return {model: get_version(model) for model in models}


def get_latest_per_business(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return the most recently loaded valid row per ABN, adding only ``name_normalized``."""
    latest = keep_greatest(
        filter_valid_register(raw, run_time), ["abn"], ["ingested_at", *REGISTER_FIELDS]
    )
    return latest.withColumn(NAME, normalized("entity_name"))


def with_known_type_flag(
    df: DataFrame, entity_types: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Add ``is_known_entity_type``, which is null for a null type.

    The row's type is always normalized. If ``ignore_case`` is false, the lookup values are not,
    so a lookup value containing an uppercase letter never matches.
    """
    lookup_key = normalized("type_name") if ignore_case else col("type_name")
    known_types = entity_types.select(
        lookup_key.alias("_type"), lit(True).alias("_listed")
    ).distinct()
    joined = skew_join(
        df.withColumn("_type", normalized("entity_type")), known_types, "_type", "left"
    )
    is_known = when(col("_type").isNotNull(), col("_listed").isNotNull())
    return joined.select(*df.columns, is_known.alias("is_known_entity_type"))


def needs_verification(is_known_column: str = "is_known_entity_type") -> Column:
    """Flag unknown entity types for verification. Null types are not flagged."""
    return col(is_known_column).eqNullSafe(False).alias("needs_verification")


def stage_web(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Build the web staging model."""
    staged = web_survivors(raw, sift_smallest).select(*WEB_FIELDS)
    return with_row_numbers(staged, "auto_id", compact=True).withColumns(
        {
            "ingested_at": timestamp_literal(run_time),
            "url_normalized": normalized("url"),
            "company_name_normalized": normalized("company_name"),
        }
    )


def stage_register(
    raw: DataFrame,
    entity_types: DataFrame,
    run_time: datetime,
    ignore_case: bool = True,
) -> DataFrame:
    """Build the register staging model."""
    staged = with_known_type_flag(
        register_survivors(raw, run_time, sift_smallest), entity_types, ignore_case
    ).select(
        *REGISTER_FIELDS,
        timestamp_literal(run_time).alias("ingested_at"),
        needs_verification(),
    )
    return with_row_numbers(staged, "auto_id", compact=True)


class Stages(NamedTuple):
    """The staged register and web DataFrames, with their join keys.

    Both have ``name_normalized``; the web DataFrame also has ``url_normalized`` and ``host``.
    """

    register: DataFrame
    web: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_time: datetime,
        deduplicate: Deduplicator = keep_smallest,
    ) -> "Stages":
        """Read the staging models in ``data_dir`` if they are up to date, otherwise stage the raw tables."""
        models = {
            name: Warehouse(spark, data_dir)[name]
            for name in ("stg_register", "stg_web")
        }
        stored_versions = {
            name: model.labels()[-1] for name, model in models.items() if model.exists()
        }
        if stored_versions and stored_versions == get_model_versions(
            spark, data_dir, run_time, *models
        ):
            return cls.from_models(*(model.read() for model in models.values()))
        return cls.from_raw(spark, data_dir, run_time, deduplicate)

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_time: datetime,
        deduplicate: Deduplicator = keep_smallest,
    ) -> "Stages":
        """Stage the raw tables on the fly, preserving each row's original ``ingested_at``."""
        register = register_survivors(
            read_table(spark, data_dir, "register_entities"), run_time, deduplicate
        )
        web = web_survivors(read_table(spark, data_dir, "web_companies"), deduplicate)
        return cls(register, web.withColumn("host", host("url_normalized")))

    @classmethod
    def from_models(cls, register: DataFrame, web: DataFrame) -> "Stages":
        """Add the join keys to the two staging models."""
        register = register.withColumn(NAME, normalized("entity_name"))
        web = web.withColumnRenamed("company_name_normalized", NAME)
        return cls(register, web.withColumn("host", host("url_normalized")))

    def select(
        self, register_columns: Sequence[str] = (), web_columns: Sequence[str] = ()
    ) -> "Stages":
        """Select ``name_normalized`` and the given columns from each DataFrame."""
        return Stages(
            self.register.select(NAME, *register_columns),
            self.web.select(NAME, *web_columns),
        )

    def stored(self) -> "Stages":
        """Materialize both DataFrames so a plan that reads them repeatedly computes them only once."""
        return Stages(*make_all_reusable(*self))


def stg_web(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the web staging model: one valid row per URL and title, with a row ID."""
    raw = read_table(spark, data_dir, "web_companies")
    (version,) = get_model_versions(spark, data_dir, run_time, "stg_web").values()
    return Warehouse(spark, destination).publish(
        "stg_web", lambda: stage_web(raw, run_time), version
    )


def stg_register(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    ignore_case: bool = True,
) -> DataFrame:
    """Publish the register staging model: one valid row per ABN and name, with a row ID."""
    raw, entity_types = (
        read_table(spark, data_dir, name)
        for name in ("register_entities", "entity_types")
    )
    (version,) = get_model_versions(spark, data_dir, run_time, "stg_register").values()
    return Warehouse(spark, destination).publish(
        "stg_register",
        lambda: stage_register(raw, entity_types, run_time, ignore_case),
        version,
    )

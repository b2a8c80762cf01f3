"""Company dimensions and the presence fact table, which link businesses to web pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.functions.times import timestamp_literal
from firmlink.operators.edit_join import edit_join
from firmlink.operators.skew import skew_join
from firmlink.plans.models.staging import NAME, Stages
from firmlink.schemas import REGISTER_FIELDS, WEB_FIELDS
from firmlink.sinks.tables import Warehouse

# Staging columns that identify a business row, a page, and a business-page pair.
BUSINESS_COLUMNS = ("abn", "entity_name")
PAGE_COLUMNS = ("url", "company_name")
PAIR_COLUMNS = BUSINESS_COLUMNS + PAGE_COLUMNS

FACT_COLUMNS = (
    "abn",
    "url",
    "entity_name",
    "industry",
    "abr_ingested_at",
    "web_ingested_at",
)


def exact_pairs(register: DataFrame, web: DataFrame) -> DataFrame:
    """Join register and web rows on the normalized name."""
    return skew_join(web, register, NAME, sparse=True)


def select_normalized_names(
    register: DataFrame, web: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select each source's normalized names, as ``register_name`` and ``web_name``."""
    return register.select(NAME).toDF("register_name"), web.select(NAME).toDF(
        "web_name"
    )


def find_similar_names(
    register: DataFrame, web: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return distinct ``register_name, web_name, name_distance`` rows within ``max_edits`` edits."""
    return edit_join(*select_normalized_names(register, web), max_edits)


def get_min_distances(name_pairs: DataFrame, name_column: str) -> DataFrame:
    """Return the minimum ``name_distance`` per ``name_column``, which is aliased to ``name_normalized``."""
    return name_pairs.groupBy(col(name_column).alias(NAME)).agg(
        F.min("name_distance").alias("name_distance")
    )


def expand_name_pairs(
    register: DataFrame, web: DataFrame, name_pairs: DataFrame
) -> DataFrame:
    """Join pairs of ``register_name`` and ``web_name`` back to their source rows.

    Matching compares distinct names and expands to rows last, so a title on a million pages is
    compared once, and the web rows are joined once.
    """
    businesses = register.withColumnRenamed(NAME, "register_name")
    pages = web.withColumnRenamed(NAME, "web_name")
    matched_businesses = skew_join(name_pairs, businesses, "register_name", sparse=True)
    return skew_join(pages, matched_businesses, "web_name", sparse=True)


def likely_pairs(
    register: DataFrame, web: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-join register and web rows whose names are within ``max_edits`` edits."""
    stages = Stages(register, web).stored()
    return expand_name_pairs(*stages, find_similar_names(*stages, max_edits))


def build_company_dimension(
    stages: Stages,
    run_time: datetime,
    register_columns: Sequence[str] = REGISTER_FIELDS,
) -> DataFrame:
    """Build the exact-match dimension of businesses and pages, including ``register_columns``."""
    return exact_pairs(*stages.select(register_columns, ["url", "industry"])).select(
        *register_columns,
        timestamp_literal(run_time).alias("abr_ingested_at"),
        "url",
        "industry",
        timestamp_literal(run_time).alias("web_ingested_at"),
    )


def build_likely_dimension(
    stages: Stages, run_time: datetime, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Build the dimension of businesses and pages whose name and title are within ``max_edits`` edits."""
    return likely_pairs(*stages.select(REGISTER_FIELDS, WEB_FIELDS), max_edits).select(
        *REGISTER_FIELDS,
        timestamp_literal(run_time).alias("abr_ingested_at"),
        *WEB_FIELDS,
        timestamp_literal(run_time).alias("web_ingested_at"),
        "name_distance",
    )


def build_presence_fact(dimension: DataFrame) -> DataFrame:
    """Build the fact table linking businesses to URLs, with one row per company dimension row."""
    return dimension.select(*FACT_COLUMNS)


def dim_companies(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the company dimension: businesses joined to pages by exact name match."""
    stages = Stages.read(spark, data_dir, run_time)
    return Warehouse(spark, destination).publish(
        "dim_companies", lambda: build_company_dimension(stages, run_time)
    )


def dim_companies_likely(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Publish the likely-match dimension: businesses joined to pages by fuzzy name match."""
    stages = Stages.read(spark, data_dir, run_time)
    return Warehouse(spark, destination).publish(
        "dim_companies_likely",
        lambda: build_likely_dimension(stages, run_time, max_edits),
    )


def fact_company_presence(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the presence fact table, which links businesses to URLs."""
    stages = Stages.read(spark, data_dir, run_time)
    return Warehouse(spark, destination).publish(
        "fact_company_presence",
        lambda: build_presence_fact(
            build_company_dimension(stages, run_time, BUSINESS_COLUMNS)
        ),
    )

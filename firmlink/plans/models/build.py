"""Orchestration of model builds, model tests and the end-to-end pipeline from landed files."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from firmlink.defaults import CRAWL_YEAR, DOMAIN_SUBSTRING, RUN_TIME
from firmlink.plans.ingest.loads import adopt_raw_tables, load_register, load_web
from firmlink.plans.models.column_tests import (
    get_model_tests,
    run_model_tests,
    run_tests_from_stages,
)
from firmlink.plans.models.dimensions import (
    build_company_dimension,
    build_likely_dimension,
    build_presence_fact,
)
from firmlink.plans.models.staging import (
    Stages,
    get_model_versions,
    stage_register,
    stage_web,
)
from firmlink.schemas import RAW_MODELS
from firmlink.session import run_concurrently
from firmlink.sinks.tables import Warehouse
from firmlink.sources.landing import Landing
from firmlink.sources.tables import read_table

MODEL_SOURCES = ("web_companies", "register_entities", "entity_types")
DERIVED_MODELS = (
    "stg_web",
    "stg_register",
    "dim_companies",
    "dim_companies_likely",
    "fact_company_presence",
)
MODELS = (*RAW_MODELS.values(), *DERIVED_MODELS)

# Takes a model name and its builder function, persists the model and reads it back.
ModelWriter = Callable[[str, Callable[[], DataFrame]], DataFrame]


def build_models(
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    writer: ModelWriter | None = None,
    names: Collection[str] = MODELS,
) -> dict[str, DataFrame]:
    """Build the models in ``names`` layer by layer, running the models within a layer concurrently.

    ``sources`` holds the ``MODEL_SOURCES``, and ``names`` must include all upstream dependencies. With
    a ``writer``, downstream layers read the persisted models. Without one, the models are views.
    """
    web, register, entity_types = (sources[name] for name in MODEL_SOURCES)
    spark, models = web.sparkSession, {}

    def get_stages() -> Stages:
        return Stages.from_models(models["stg_register"], models["stg_web"])

    layers = [
        {
            "raw_web": lambda: web,
            "raw_register": lambda: register,
            "stg_web": lambda: stage_web(web, run_time),
            "stg_register": lambda: stage_register(register, entity_types, run_time),
        },
        {
            "dim_companies": lambda: build_company_dimension(get_stages(), run_time),
            "dim_companies_likely": lambda: build_likely_dimension(
                get_stages(), run_time
            ),
        },
        {"fact_company_presence": lambda: build_presence_fact(models["dim_companies"])},
    ]

    def build_model(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return writer(name, builder) if writer else builder()

    for layer in layers:
        tasks = {
            name: partial(build_model, name, builder)
            for name, builder in layer.items()
            if name in names
        }
        models.update(zip(tasks, run_concurrently(spark, *tasks.values())))
    return models


def store_models(
    data_dir: str,
    run_time: datetime,
    warehouse: Warehouse,
    names: Collection[str] = MODELS,
) -> dict[str, DataFrame]:
    """Build and publish models to the warehouse, recording source versions for raw and staging models."""
    spark = warehouse.spark
    versions = get_model_versions(
        spark, data_dir, run_time, *RAW_MODELS.values(), "stg_web", "stg_register"
    )

    def publish_model(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return warehouse.publish(name, builder, versions.get(name, "all"))

    return build_models(read_sources(spark, data_dir), run_time, publish_model, names)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the models' source tables from ``data_dir``."""
    return {name: read_table(spark, data_dir, name) for name in MODEL_SOURCES}


def raw_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw web model: all loaded pages, unmodified, with the declared schema."""
    return read_table(spark, data_dir, "web_companies")


def raw_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw register model: all loaded register rows, unmodified, with the declared schema."""
    return read_table(spark, data_dir, "register_entities")


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and persist all seven models, and return their row and column counts.

    Each model is also registered as a temporary view, so Spark SQL can query it by name.
    """
    models = store_models(data_dir, run_time, Warehouse(spark, destination))
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    model_stats = (
        df.agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in models.items()
    )
    return reduce(DataFrame.union, model_stats)


def check_all_models(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the declared column tests on the models and return the result of each.

    Use the models stored in ``data_dir`` if all tested models exist there; otherwise build them first.
    """
    warehouse = Warehouse(spark, data_dir)
    tested_models = get_model_tests().keys()
    if all(warehouse[name].exists() for name in tested_models):
        return run_model_tests({name: warehouse[name].read() for name in tested_models})
    stages = build_models(
        read_sources(spark, data_dir), run_time, names=("stg_register", "stg_web")
    )
    return run_tests_from_stages(**stages, run_time=run_time)


def landed_files_to_presence(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    landing: Landing | None = None,
    year: int = CRAWL_YEAR,
    domain_text: str = DOMAIN_SUBSTRING,
) -> DataFrame:
    """Ingest the landed files, build the models, store the test results and return the fact table.

    The raw tables are initialized as copies of those in ``data_dir``. An interrupted run is safe to retry.
    """
    warehouse = Warehouse(spark, destination)
    landing = landing or Landing.from_tables(spark, data_dir)
    adopt_raw_tables(warehouse, data_dir)
    run_concurrently(
        spark,
        lambda: load_web(landing, warehouse, run_time, year, domain_text),
        lambda: load_register(landing, warehouse, run_time),
        lambda: warehouse["entity_types"].replace(
            read_table(spark, data_dir, "entity_types")
        ),
    )
    models = store_models(warehouse.root, run_time, warehouse, DERIVED_MODELS)
    warehouse["model_tests"].replace(run_model_tests(models))
    return models["fact_company_presence"]

"""Resolve and read source tables by logical name."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from firmlink.operators.sizing import repartition_if_small
from firmlink.schemas import RAW_MODELS, SOURCE_SCHEMAS
from firmlink.sinks import files
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.register_xml import parse_register_xml


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def find_stored_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Find the ingested source table, falling back to its raw model if the directory has only models."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse[name].exists():
        return warehouse[name]
    if name in RAW_MODELS and not files.exists(spark, table_path(data_dir, name)):
        return (
            warehouse[RAW_MODELS[name]]
            if warehouse[RAW_MODELS[name]].exists()
            else None
        )
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, preferring a stored table in ``data_dir`` to plain Parquet."""
    if stored_table := find_stored_table(spark, data_dir, name):
        return stored_table.read(SOURCE_SCHEMAS[name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version label that changes whenever the source table does. A raw model inherits its source's."""
    stored_table = find_stored_table(spark, data_dir, name)
    if stored_table and not stored_table.path.endswith(f"/{name}"):
        return stored_table.labels()[-1]
    fingerprint = (
        stored_table.current_commits()[-1].folder
        if stored_table
        else files.fingerprint_path(spark, table_path(data_dir, name))
    )
    return sha256(fingerprint.encode()).hexdigest()[:16]


def read_wat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpacked WAT records, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "wat_records"))


def read_register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpacked register records and add their parsed fields and ``is_well_formed``."""
    return parse_register_xml(
        repartition_if_small(read_table(spark, data_dir, "register_records"))
    )

"""Track changes to businesses and pages across loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlink.defaults import RUN_TIME
from firmlink.operators.timeline import detect_state_changes
from firmlink.plans.models.staging import NAME, filter_valid_register, filter_valid_web
from firmlink.sinks.tables import Warehouse
from firmlink.sources.tables import read_table

TRACKED_COLUMNS = (NAME, "entity_status", "entity_postcode")


def build_register_history(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build an SCD Type 2 history with one row per business version; ``valid_to`` is exclusive."""
    return detect_state_changes(
        filter_valid_register(raw_df, run_time), "abn", "ingested_at", TRACKED_COLUMNS
    ).select(
        "abn",
        col("change_no").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("ingested_at").alias("valid_from"),
        col("next_change_at").alias("valid_to"),
        col("next_change_at").isNull().alias("is_current"),
    )


def register_history(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the history of each business's name, status and postcode, with validity periods."""
    versions = build_register_history(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    return Warehouse(spark, destination)["register_history"].replace(versions)


def web_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page title changes between loads, which may indicate a rename or a change of ownership."""
    page_snapshots = filter_valid_web(read_table(spark, data_dir, "web_companies"))
    changes = detect_state_changes(
        page_snapshots, "url_normalized", "ingested_at", [NAME]
    )
    return changes.filter(col("previous").isNotNull()).select(
        "url_normalized",
        col("ingested_at").alias("changed_at"),
        col("previous")[NAME].alias("old_name"),
        col(NAME).alias("new_name"),
        col("previous.ingested_at").alias("previous_seen_at"),
    )

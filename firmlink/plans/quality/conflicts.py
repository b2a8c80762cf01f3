"""Reports on conflicting register records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest

from firmlink.defaults import RUN_TIME
from firmlink.functions.text import normalized
from firmlink.functions.times import written_date
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.models.staging import (
    REGISTER_KEY,
    register_survivors,
    filter_valid_register,
)
from firmlink.sources.tables import read_table


def abn_name_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return staged rows whose ABN has multiple names and therefore fails the uniqueness test."""
    deduplicated = register_survivors(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    staged = reusable(deduplicated.select("abn", "entity_name", "entity_status"))
    conflicts = (
        staged.groupBy("abn")
        .agg(count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    return skew_join(staged, conflicts, "abn")


def register_duplicate_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return staging keys whose rows have conflicting attributes, so deduplication loses information."""
    attributes = {
        "status": col("entity_status"),
        "postcode": col("entity_postcode"),
        "type": normalized("entity_type"),
        "state": normalized("entity_state"),
        "start_date": written_date(col("entity_start_date")),
    }
    valid = filter_valid_register(
        read_table(spark, data_dir, "register_entities"), run_time
    ).withColumns(attributes)
    # Five distinct counts expand each row five times, so pre-aggregate identical rows first.
    variants = valid.groupBy(*REGISTER_KEY, *attributes).count()
    counts_per_key = variants.groupBy(*REGISTER_KEY).agg(
        F.sum("count").alias("row_count"),
        *(count_distinct(name).alias(f"{name}_count") for name in attributes),
    )
    return counts_per_key.filter(
        greatest(*(f"{name}_count" for name in attributes)) > 1
    )

"""Daily volume and data quality metrics for incoming web rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest
from pyspark.sql.streaming import StreamingQuery

from firmlink.functions.rules import url_rules, fails_any_rule, web_rules
from firmlink.sinks.tables import Warehouse
from firmlink.streaming.arrivals import DEFAULT_NUM_BATCHES, stream_table
from firmlink.streaming.batches import start_foreach_batch


def daily_quality(raw_df: DataFrame) -> DataFrame:
    """Count rows and rejections by reason for each ``load_date``. Accepts batch or streaming input."""
    rules = web_rules()
    rejection_flags = {
        "bad_url": fails_any_rule(url_rules()),
        "bad_name": ~rules["is_valid_company"],
        "bad_industry": ~rules["is_valid_industry"],
    }
    return (
        raw_df.withColumns(rejection_flags)
        .groupBy(col("ingested_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(flag).alias(flag) for flag in rejection_flags),
            count_if(greatest(*rejection_flags)).alias("rejected"),
        )
        .withColumn("reject_share", col("rejected") / col("row_count"))
    )


def start_daily_quality(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_quality`` table. State is only one row per day, so each micro-batch overwrites it."""
    table = warehouse["daily_quality"]
    return start_foreach_batch(
        daily_quality(raw_df), table.replace, table, interval, output_mode="complete"
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Monitor daily volume and rejections by reason for a stream of raw web rows."""
    warehouse = Warehouse(spark, destination)
    raw_df = stream_table(data_dir, "web_companies", warehouse, batches)
    start_daily_quality(raw_df, warehouse).awaitTermination()
    return warehouse["daily_quality"].read()

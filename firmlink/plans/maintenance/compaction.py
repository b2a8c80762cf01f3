"""Compact the raw web table by removing duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmlink.schemas import WEB_FIELDS
from firmlink.sinks.publishing import ParquetPublisher
from firmlink.sources.tables import read_table


def compact_web(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding ``load_date`` and a ``copies`` count. The operation is idempotent."""
    copy_count = col("copies") if "copies" in raw_df.columns else lit(1)
    load_date = col("ingested_at").cast("date").alias("load_date")
    return raw_df.groupBy(*WEB_FIELDS, "ingested_at", load_date).agg(
        F.sum(copy_count).alias("copies")
    )


def raw_web_compaction(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the deduplicated raw web rows as ``web_compacted``, partitioned by ``load_date``."""
    compacted_df = compact_web(read_table(spark, data_dir, "web_companies"))
    # Rebalancing writes a small date partition as one file and splits a large one across tasks.
    rebalanced_df = compacted_df.hint("rebalance", "load_date")
    return ParquetPublisher(spark, destination).publish(
        "web_compacted", lambda: rebalanced_df, ["load_date"]
    )

"""Publish the models as plain Parquet directories and build a catalogue of their columns."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, posexplode

from firmlink.defaults import LOAD_CUTOFF, RUN_TIME
from firmlink.functions.times import is_loaded_since
from firmlink.plans.models.build import MODELS, build_models, read_sources
from firmlink.schemas import RAW_TABLES
from firmlink.sinks.publishing import ParquetPublisher

# A bitmask tracks which columns contain a value, so columns are processed in batches of this size.
_MASK_BITS = 64


def build_catalogue(spark: SparkSession, model_paths: Mapping[str, str]) -> DataFrame:
    """Return the position, type, and row, null and distinct counts of each Parquet model's columns.

    Row and null counts need no shuffle of the rows, and distinct counts share one aggregation by value.
    A value found in several columns of a model, such as a URL and its normalized form, is shuffled once.
    """
    column_metadata = []
    row_count_dfs = []
    mask_count_dfs = []
    for model, path in model_paths.items():
        df = spark.read.parquet(path)
        for start in range(0, len(df.columns), _MASK_BITS):
            mask_count_dfs.append(
                _count_distinct_by_mask(
                    df.select(df.columns[start : start + _MASK_BITS]),
                    len(column_metadata) + start,
                )
            )
        model_counts = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        model_counts = model_counts.select("row_count", posexplode("filled"))
        column_id_expr = f"pos + {len(column_metadata)} AS column_id"
        row_count_dfs.append(
            model_counts.selectExpr(
                column_id_expr, "row_count", "row_count - col AS null_count"
            )
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1):
            column_metadata.append(
                (len(column_metadata), model, name, position, data_type)
            )

    mask_bits = reduce(DataFrame.union, mask_count_dfs).withColumn(
        "bit", explode(lit(list(range(_MASK_BITS))))
    )
    mask_bits = mask_bits.filter("getbit(mask, bit) = 1").groupBy(
        expr("first_id + bit").alias("column_id")
    )
    distinct_counts = mask_bits.agg(F.sum("count").alias("distinct_count"))
    column_stats = reduce(DataFrame.union, row_count_dfs).join(
        distinct_counts, "column_id", "left"
    )
    metadata_fields = ["column_id", "model", "column_name", "column_no", "data_type"]
    metadata_df = spark.createDataFrame(
        pa.table(list(zip(*column_metadata)), metadata_fields)
    )
    metadata_df = metadata_df.withColumn("column_no", col("column_no").cast("int"))
    return (
        metadata_df.join(column_stats, "column_id", "left").drop("column_id").fillna(0)
    )


def _count_distinct_by_mask(df: DataFrame, first_column_id: int) -> DataFrame:
    """Count distinct values per ``mask``, the bitmask of the columns in which a value appears."""
    cells = df.select(
        posexplode(array(*(col(name).cast("string") for name in df.columns)))
    )
    masks = (
        cells.filter("col IS NOT NULL")
        .groupBy("col")
        .agg(expr("bit_or(shiftleft(1L, pos)) AS mask"))
    )
    return masks.groupBy("mask").count().withColumn("first_id", lit(first_column_id))


def publish_models(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoff: datetime = LOAD_CUTOFF,
) -> DataFrame:
    """Publish the seven models as plain Parquet, refresh them, and return their column catalogue.

    If the destination is missing any model, all are first built from the rows loaded before ``cutoff``.
    """
    publisher = ParquetPublisher(spark, destination)
    sources = read_sources(spark, data_dir)
    if not all(map(publisher.exists, MODELS)):
        pre_cutoff_sources = {
            name: sources[name].filter(~is_loaded_since(cutoff))
            for name in RAW_TABLES.values()
        }
        build_models(sources | pre_cutoff_sources, run_time, publisher.publish)
    build_models(sources, run_time, publisher.publish)
    return build_catalogue(spark, {name: publisher.path(name) for name in MODELS})

"""Approximate distinct counts, overlap and frequent values using Spark's mergeable sketches."""

from datetime import date, datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from firmlink.defaults import RUN_TIME
from firmlink.functions.text import has_text, normalized
from firmlink.functions.times import timestamp_literal, truncate_to_month
from firmlink.functions.urls import host
from firmlink.plans.models.staging import NAME, filter_valid_register, filter_valid_web
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Warehouse
from firmlink.sources.tables import read_table

# Sketches of 2 ** 15 entries have a standard error of about 0.5%.
SKETCH_BITS = 15

_MEASURES = ("url", "host", "name")


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so the final merge receives only a few sketches."""
    return spark_partition_id() % 128


def summarize_months(raw: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and an HLL ``sketch`` per ``load_month`` and ``measure``."""
    # Hash the values first, because the sketch would otherwise ignore an empty host.
    hashes = dict(zip(_MEASURES, map(xxhash64, ("url_normalized", host("url"), NAME))))
    partial_sketches = (
        filter_valid_web(raw)
        .filter(col("ingested_at").isNotNull())
        .withColumn("merge_group", _merge_salt())
        .groupBy(truncate_to_month("ingested_at").alias("load_month"), "merge_group")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in hashes.items()
            ),
        )
    )
    return _merge_summaries(
        partial_sketches.unpivot(
            ["load_month", "row_count"], list(_MEASURES), "measure", "sketch"
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("load_month", "measure").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_monthly_cardinality(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts from one or more summaries per month."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy("load_month")
    )
    estimates = _merge_summaries(summaries).withColumns(
        {
            "in_month": hll_sketch_estimate("sketch"),
            "to_date": hll_sketch_estimate(cumulative_sketch),
        }
    )

    def pivot_estimate(measure: str, column: str) -> Column:
        return F.max(when(col("measure") == measure, col(column)))

    return estimates.groupBy("load_month", "row_count").agg(
        *(
            pivot_estimate(name, "in_month").alias(f"{name}_count")
            for name in _MEASURES
        ),
        *(
            pivot_estimate(name, "to_date").alias(f"{name}s_to_date")
            for name in _MEASURES
        ),
    )


def approx_load_cardinality(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate distinct pages, hosts and titles, per load month and cumulatively.

    The summaries are stored as ``monthly_summaries``. If ``since`` is given, months before the
    one containing that date reuse their stored summaries, so their raw rows are not needed.
    """
    raw = read_table(spark, data_dir, "web_companies")
    table = Warehouse(spark, destination)["monthly_summaries"]
    if since:
        month_start = timestamp_literal(datetime(since.year, since.month, 1))
        prior_summaries = table.read().filter(
            col("load_month") < month_start.cast("date")
        )
        summaries = prior_summaries.unionByName(
            summarize_months(raw.filter(col("ingested_at") >= month_start))
        )
    else:
        summaries = summarize_months(raw)
    return estimate_monthly_cardinality(
        table.replace(summaries, partition_by=["load_month"])
    )


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Return values making up at least ``share`` of a single-column DataFrame, with ``estimated_rows``.

    Values with less than half that share never appear. Each merge group is sketched and reports
    enough values to keep the total error below a quarter of the share. The cutoff lies midway
    between the share and half the share.
    """
    (column,) = df.columns
    k = lit(ceil(10 / share))
    max_items_tracked = lit(ceil(30 / share))
    top_k = call_function("approx_top_k", column, k, max_items_tracked)
    partial_counts = materialize(
        df.withColumn("merge_group", _merge_salt())
        .groupBy("merge_group")
        .agg(count(column).alias("rows"), top_k.alias("top"))
    )
    return (
        partial_counts.select(inline("top").alias(column, "estimate"))
        .groupBy(column)
        .agg(F.sum("estimate").alias("estimated_rows"))
        .filter(
            col("estimated_rows")
            >= partial_counts.agg(F.sum("rows")).scalar() * (0.75 * share)
        )
    )


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find titles frequent enough to be hot keys in a name match, with estimated row counts."""
    titled_pages = read_table(spark, data_dir, "web_companies").filter(
        has_text("company_name")
    )
    return find_frequent_values(
        titled_pages.select(normalized("company_name").alias(NAME)), share
    )


def approx_name_overlap(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate distinct names in each source, their union and their intersection, without a join."""
    register = filter_valid_register(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    web = filter_valid_web(read_table(spark, data_dir, "web_companies"))
    names = register.select(col(NAME).alias("register")).unionByName(
        web.select(col(NAME).alias("web")), allowMissingColumns=True
    )
    sources = names.columns
    merged_sketches = (
        names.withColumn("merge_group", _merge_salt())
        .groupBy("merge_group")
        .agg(
            *(theta_sketch_agg(source, SKETCH_BITS).alias(source) for source in sources)
        )
        .agg(
            *(theta_union_agg(source, SKETCH_BITS).alias(source) for source in sources)
        )
    )
    return merged_sketches.select(
        *(theta_sketch_estimate(source).alias(f"{source}_names") for source in sources),
        theta_sketch_estimate(theta_union(*sources, SKETCH_BITS)).alias("all_names"),
        theta_sketch_estimate(theta_intersection(*sources)).alias("shared_names"),
    )

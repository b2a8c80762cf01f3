"""Match streaming pages to businesses.

Stateful deduplication emits each distinct page once, so each link is written once and no
micro-batch needs to read the existing links.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.operators.dedup import sift_smallest
from firmlink.operators.edit_join import EditIndex
from firmlink.operators.incremental import IncrementalInput, incremental_join
from firmlink.operators.sizing import reusable
from firmlink.operators.time_joins import time_proximity_join, time_bucket
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    exact_pairs,
    expand_name_pairs,
)
from firmlink.plans.models.staging import (
    NAME,
    WEB_KEY,
    register_survivors,
    filter_valid_register,
    filter_valid_web,
)
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Table, Warehouse
from firmlink.sources.pages import extract_pages
from firmlink.sources.tables import read_table
from firmlink.streaming.arrivals import (
    DEFAULT_NUM_BATCHES,
    deduplicate_stream,
    stream_table,
)
from firmlink.streaming.batches import start_foreach_batch

# Maximum gap between the ingestion times of a register row and a page in a fresh match.
FRESH_MATCH_WINDOW = timedelta(days=14)


def _start_linking(
    raw_df: DataFrame,
    link_fn: Callable[[DataFrame], DataFrame],
    table: Table,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(pages_df: DataFrame, label: str) -> None:
        table.append(link_fn(materialize(pages_df, table.spark)), label)

    return start_foreach_batch(
        deduplicate_stream(filter_valid_web(raw_df).select(*WEB_KEY)),
        write_batch,
        table,
        interval,
    )


def start_exact_match(
    records_df: DataFrame,
    register_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Match incoming WAT records to staged businesses by exact name and append to ``exact_links``."""
    businesses_df = reusable(
        register_df.select(NAME, *BUSINESS_COLUMNS, "entity_status")
    )

    def link_pages(pages_df: DataFrame) -> DataFrame:
        return exact_pairs(businesses_df, pages_df).select(
            *BUSINESS_COLUMNS, "url_normalized", "entity_status"
        )

    return _start_linking(
        extract_pages(records_df), link_pages, warehouse["exact_links"], interval
    )


def start_likely_match(
    raw_df: DataFrame,
    register_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_edits: int = MAX_EDITS,
) -> StreamingQuery:
    """Fuzzy-match incoming web rows to staged businesses by name and append to ``likely_links``."""
    businesses_df = reusable(register_df.select(NAME, *BUSINESS_COLUMNS))
    index = EditIndex(
        businesses_df.select(NAME).toDF("register_name"), max_edits, reused=True
    )

    def link_pages(pages_df: DataFrame) -> DataFrame:
        name_pairs_df = index.search(pages_df.select(NAME).toDF("web_name"))
        title = col("web_name").alias("company_name_normalized")
        pairs_df = expand_name_pairs(businesses_df, pages_df, name_pairs_df)
        return pairs_df.select(
            *BUSINESS_COLUMNS, "url_normalized", title, "name_distance"
        )

    return _start_linking(raw_df, link_pages, warehouse["likely_links"], interval)


def start_two_sided_match(
    raw_register_df: DataFrame,
    raw_web_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    interval: str | None = None,
    max_gap: timedelta = FRESH_MATCH_WINDOW,
) -> StreamingQuery:
    """Join the two streams on name and append pairs ingested within ``max_gap`` to ``fresh_matches``.

    A stream-stream join would keep all rows for a common name in one task's state forever. Instead,
    rows from both sides are stored in a table partitioned by time bucket, and each micro-batch is
    joined only with its own and adjacent buckets.
    """
    sightings_table = warehouse["name_sightings"]
    matches_table = warehouse["fresh_matches"]

    def tag_source(valid_df: DataFrame, key_col: str) -> DataFrame:
        timestamped_df = valid_df.filter(col("ingested_at").isNotNull())
        return timestamped_df.select(
            lit(key_col).alias("kind"), col(key_col).alias("id"), NAME, "ingested_at"
        )

    def select_source(
        sightings: IncrementalInput, key_col: str, time_col: str
    ) -> IncrementalInput:
        columns = col("id").alias(key_col), NAME, col("ingested_at").alias(time_col)
        return IncrementalInput(
            *(df.filter(col("kind") == key_col).select(*columns) for df in sightings)
        )

    def join_sources(web_df: DataFrame, register_df: DataFrame) -> DataFrame:
        pairs_df = time_proximity_join(
            web_df, register_df, NAME, "web_ingested_at", "abr_ingested_at", max_gap
        )
        return pairs_df.select(
            "abn", NAME, "url_normalized", "abr_ingested_at", "web_ingested_at"
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        bucketed_df = materialize(batch_df, warehouse.spark).withColumn(
            "stretch", time_bucket("ingested_at", max_gap)
        )
        new_df = sightings_table.append(
            bucketed_df.hint("rebalance", "stretch"), label, partition_by=["stretch"]
        )
        batch_buckets = [
            row.stretch for row in new_df.select("stretch").distinct().collect()
        ]
        candidate_buckets = {
            bucket + offset for bucket in batch_buckets for offset in (-1, 0, 1)
        }
        sightings = IncrementalInput(
            sightings_table.read_before(label).filter(
                col("stretch").isin(candidate_buckets)
            ),
            new_df,
        )
        web_input = select_source(sightings, "url_normalized", "web_ingested_at")
        matches_table.append(
            incremental_join(
                join_sources,
                web_input,
                select_source(sightings, "abn", "abr_ingested_at"),
            ),
            label,
        )

    register_df = tag_source(filter_valid_register(raw_register_df, run_time), "abn")
    deduplicated_df = deduplicate_stream(
        register_df.union(tag_source(filter_valid_web(raw_web_df), "url_normalized"))
    )
    return start_foreach_batch(deduplicated_df, write_batch, matches_table, interval)


def stream_exact_match(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Link a stream of WAT records directly to the staged register by exact name match."""
    warehouse = Warehouse(spark, destination)
    records_df = stream_table(data_dir, "wat_records", warehouse, batches)
    register_df = register_survivors(
        read_table(spark, data_dir, "register_entities"), run_time
    )
    start_exact_match(records_df, register_df, warehouse).awaitTermination()
    return warehouse["exact_links"].read()


def stream_likely_match(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Fuzzy-match a stream of raw web rows against the staged register."""
    warehouse = Warehouse(spark, destination)
    raw_df = stream_table(data_dir, "web_companies", warehouse, batches)
    register_df = register_survivors(
        read_table(spark, data_dir, "register_entities"), run_time, sift_smallest
    )
    start_likely_match(raw_df, register_df, warehouse).awaitTermination()
    return warehouse["likely_links"].read()


def stream_two_sided_match(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Match rows from the register and web streams that were ingested within two weeks of each other."""
    warehouse = Warehouse(spark, destination)
    register_df = stream_table(data_dir, "register_entities", warehouse, batches)
    web_df = stream_table(data_dir, "web_companies", warehouse, batches)
    start_two_sided_match(register_df, web_df, warehouse, run_time).awaitTermination()
    return warehouse["fresh_matches"].read()

"""Match coverage reports: matched and unmatched businesses and page titles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    upper,
    when,
)

from firmlink.defaults import RUN_TIME
from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    get_min_distances,
    find_similar_names,
)
from firmlink.plans.models.staging import NAME, Stages


def count_pages_and_hosts_per_title(web: DataFrame) -> DataFrame:
    """Return ``page_count`` and ``host_count`` for each normalized title."""
    page_counts = web.groupBy(NAME, "host").count()
    return page_counts.groupBy(NAME).agg(
        F.sum("count").alias("page_count"), count("*").alias("host_count")
    )


def state_code() -> Column:
    """Return the state as a report grouping key: uppercased, with null replaced by an empty string."""
    return coalesce(upper("entity_state"), lit("")).alias("entity_state")


def find_unmatched_businesses(stages: Stages) -> DataFrame:
    """Return the active rows of businesses that have no likely match under any of their names."""
    output_columns = [
        *BUSINESS_COLUMNS,
        "entity_type",
        "entity_postcode",
        "entity_state",
    ]
    register = reusable(stages.register.select(NAME, "entity_status", *output_columns))
    matched_names = find_similar_names(register, stages.web).withColumnRenamed(
        "register_name", NAME
    )
    matched_businesses = skew_join(
        register.select("abn", NAME), matched_names, NAME, "left_semi"
    )
    active_businesses = register.filter(col("entity_status") == "ACT").select(
        *output_columns
    )
    return skew_join(active_businesses, matched_businesses, "abn", "left_anti")


def find_unmatched_titles(stages: Stages) -> DataFrame:
    """Return titles that have no likely match, with their page and host counts."""
    titles = reusable(count_pages_and_hosts_per_title(stages.web))
    matched_titles = get_min_distances(
        find_similar_names(stages.register, titles), "web_name"
    )
    return titles.join(matched_titles, NAME, "left_anti").withColumnRenamed(
        NAME, "company_name_normalized"
    )


def coverage_by_state_and_type(stages: Stages) -> DataFrame:
    """Count distinct businesses, and those matched, by state and type, with subtotals and a grand total."""
    state = col("entity_state")
    entity_type = col("entity_type")
    abn = col("abn")
    register = reusable(
        stages.register.select(
            abn, NAME, state_code(), coalesce(entity_type, lit("")).alias("entity_type")
        )
    )
    matched_names = get_min_distances(
        find_similar_names(register, stages.web), "register_name"
    )
    businesses = (
        skew_join(register, matched_names, NAME, "left")
        .groupingSets(
            [[state, entity_type, abn], [state, abn], [entity_type, abn], [abn]],
            state,
            entity_type,
            abn,
        )
        .agg(F.min("name_distance").alias("name_distance"))
    )
    coverage_counts = businesses.groupBy(state, entity_type).agg(
        count("*").alias("abn_count"),
        count_if(col("name_distance") == 0).alias("exact_abns"),
        count("name_distance").alias("likely_abns"),
    )
    grouped_by = concat_ws(
        "_", when(state.isNotNull(), "state"), when(entity_type.isNotNull(), "type")
    )
    return coverage_counts.select(
        when(grouped_by == "", "total").otherwise(grouped_by).alias("grouped_by"),
        "*",
        expr("exact_abns / abn_count AS exact_share"),
        expr("likely_abns / abn_count AS likely_share"),
    )


def entities_without_presence(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report active businesses that have no exact or likely match to any page."""
    return find_unmatched_businesses(Stages.read(spark, data_dir, run_time))


def unmatched_web_names(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report unmatched titles with their page and host counts, to show where matching should improve."""
    return find_unmatched_titles(Stages.read(spark, data_dir, run_time))


def presence_coverage(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the share of businesses with a web presence by state and entity type, with subtotals."""
    return coverage_by_state_and_type(Stages.read(spark, data_dir, run_time))

"""Connected components of businesses linked by shared sites, and of names linked by fuzzy matches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, collect_list, explode

from firmlink.defaults import DIRECTORY_BUSINESSES, MAX_EDITS, RUN_TIME
from firmlink.operators.components import label_components
from firmlink.operators.ranking import top_n_per_group
from firmlink.operators.sizing import make_all_reusable, reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.matching.crowds import count_businesses
from firmlink.plans.models.dimensions import exact_pairs, find_similar_names
from firmlink.plans.models.staging import NAME, Stages


def group_by_shared_hosts(
    stages: Stages, too_many_links: int = DIRECTORY_BUSINESSES
) -> DataFrame:
    """Return each exactly matched ``abn`` with its ``group_id`` and ``group_size``.

    A host with at least ``too_many_links`` businesses is treated as a directory, and a business on
    that many hosts as having a generic name. Neither indicates ownership, so their links are excluded.
    """
    register, name_hosts = make_all_reusable(
        stages.register.select("abn", NAME), stages.web.select(NAME, "host").distinct()
    )
    name_hosts = reusable(skew_join(name_hosts, register, NAME, "left_semi"))
    sites = name_hosts.filter(col("host") != "")
    # Capping hosts per name is safe: a name that reaches the cap has its businesses excluded as generic.
    capped_sites = top_n_per_group(sites, [NAME], ["host"], too_many_links, "host_no")
    links, shared_hosts = make_all_reusable(
        exact_pairs(register, capped_sites).select("abn", "host").distinct(),
        count_businesses(register, sites).filter(
            col("abn_count").between(2, too_many_links - 1)
        ),
    )
    generic_abns = links.groupBy("abn").count().filter(col("count") >= too_many_links)
    links = skew_join(
        skew_join(links, shared_hosts, "host", "left_semi"),
        generic_abns,
        "abn",
        "left_anti",
    )
    # Each host now has fewer than too_many_links businesses; connect them in a star around the lowest ABN.
    abns_by_host = links.groupBy("host").agg(collect_list("abn").alias("abns"))
    edges = abns_by_host.select(array_min("abns"), explode("abns"))

    matched_abns = (
        skew_join(register, name_hosts, NAME, "left_semi").select("abn").distinct()
    )
    return label_components(matched_abns, edges).toDF("abn", "group_id", "group_size")


def cluster_name_variants(stages: Stages, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return each distinct name from either source with its ``cluster_id`` and ``cluster_size``."""
    register, web = make_all_reusable(*(df.select(NAME).distinct() for df in stages))
    edges = find_similar_names(register, web, max_edits).filter(
        "register_name <> web_name"
    )
    clusters = label_components(
        register.union(web).distinct(), edges.drop("name_distance")
    )
    return clusters.toDF(NAME, "cluster_id", "cluster_size")


def company_groups(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    too_many_links: int = DIRECTORY_BUSINESSES,
) -> DataFrame:
    """Group businesses that share websites, excluding directories and generic names."""
    return group_by_shared_hosts(Stages.read(spark, data_dir, run_time), too_many_links)


def name_variant_clusters(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Cluster name variants that are transitively connected by fuzzy matches."""
    return cluster_name_variants(Stages.read(spark, data_dir, run_time), max_edits)

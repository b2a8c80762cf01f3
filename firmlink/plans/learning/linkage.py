"""Unsupervised record linkage: estimate match probabilities from unlabelled candidate pairs."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, when

from firmlink.defaults import DIRECTORY_BUSINESSES, RUN_TIME
from firmlink.functions.text import normalized
from firmlink.operators.agreement import AgreementModel
from firmlink.plans.learning.evidence import (
    materialize_context_stages,
    build_pair_features,
    with_context,
    with_comparison_columns,
)
from firmlink.plans.matching.names import join_on_host_name
from firmlink.plans.matching.tiers import is_title_match, rank_name_pairs
from firmlink.plans.models.dimensions import (
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    expand_name_pairs,
)
from firmlink.plans.models.staging import NAME, Stages
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Warehouse

# Agreement levels for each comparison, strongest first.
COMPARISONS = {
    "name_agreement": ("same", "mentioned", "near", "other", "taken"),
    "host_agreement": ("same", "partial", "other"),
    "place_agreement": ("same", "other"),
}


def generate_candidate_pairs(stages: Stages) -> DataFrame:
    """Return distinct pairs with a similar name, the same core name, or a host that matches the name."""
    register, web = stages
    name_pairs = rank_name_pairs(register, web).drop("rank").distinct()
    title_matches = expand_name_pairs(
        register, web.select(NAME, *PAGE_COLUMNS), name_pairs
    )
    host_matches = join_on_host_name(register, web.select(*PAGE_COLUMNS, "host"))
    # Filter out host matches that also match by title, which deduplicates without a shuffle.
    host_matches = host_matches.filter(
        ~is_title_match(normalized("entity_name"), normalized("company_name"))
    )
    columns = [*PAIR_COLUMNS, "entity_postcode"]
    return title_matches.select(*columns).union(host_matches.select(*columns))


def compute_comparison_levels(candidates: DataFrame, stages: Stages) -> DataFrame:
    """Compute each pair's agreement levels; ``place_agreement`` is null if the host has no postcode.

    The name level is ``taken`` if the title is generic or exactly matches a different business's name.
    """
    features = build_pair_features()
    same_place = col("same_place")
    name_level = (
        when(col("title_hosts") >= DIRECTORY_BUSINESSES, "taken")
        .when(features["same_core_name"], "same")
        .when(col("title_holders") > 0, "taken")
        .when(features["title_has_name"], "mentioned")
        .when(features["near_name"], "near")
        .otherwise("other")
    )
    host_level = (
        when(features["host_spells_name"], "same")
        .when(
            features["host_has_first_word"] | features["path_has_first_word"], "partial"
        )
        .otherwise("other")
    )
    place_level = when(same_place, "same").when(~same_place, "other")
    levels = dict(zip(COMPARISONS, (name_level, host_level, place_level)))
    return (
        with_comparison_columns(with_context(candidates, stages))
        .withColumns(levels)
        .select(*PAIR_COLUMNS, *levels)
    )


def unsupervised_linkage(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return candidate pairs with their name, host and location agreement levels and a match probability.

    The weight of each level is estimated from the candidates and saved to ``linkage_weights``.
    """
    stages = materialize_context_stages(Stages.read(spark, data_dir, run_time))
    comparison_vectors = materialize(
        compute_comparison_levels(generate_candidate_pairs(stages), stages),
        compact=True,
    )
    model = AgreementModel.fit(comparison_vectors, COMPARISONS)
    weights = [
        {"comparison": comparison, "level": level, "weight": weight}
        for (comparison, level), weight in model.weights.items()
    ]
    table = Warehouse(spark, destination)["linkage_weights"]
    table.replace(spark.createDataFrame(pa.Table.from_pylist(weights)).coalesce(1))
    scored_pairs = comparison_vectors.withColumn("match_weight", model.log_odds())
    return scored_pairs.withColumn(
        "match_probability", 1 / (1 + exp(-col("match_weight")))
    )

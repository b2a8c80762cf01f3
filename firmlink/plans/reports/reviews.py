"""Manual review reports: match rule evaluation, sampling of unreviewed pairs, and final link decisions."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    expr,
    least,
    levenshtein,
    lit,
    struct,
    when,
)

from firmlink.defaults import MAX_EDITS, RUN_TIME
from firmlink.functions.text import digest, normalized
from firmlink.operators.dedup import keep_greatest, sift_smallest
from firmlink.operators.ranking import top_n_per_group
from firmlink.operators.sizing import broadcast_if_small, with_pushdown_barrier
from firmlink.operators.skew import skew_join, build_bloom_filter
from firmlink.plans.models.dimensions import (
    BUSINESS_COLUMNS,
    PAGE_COLUMNS,
    PAIR_COLUMNS,
    likely_pairs,
)
from firmlink.plans.models.staging import Stages
from firmlink.plans.reports.thresholds import aggregate_per_threshold
from firmlink.sinks.publishing import ParquetPublisher
from firmlink.sinks.scratch import materialize
from firmlink.sources.tables import read_table

# Review labels get a higher broadcast threshold than usual because they are joined to all pairs.
_MAX_VERDICT_BYTES = 64 * 2**20

_SAMPLE_ORDER = ("lot", "entity_name", "url")


def _pair_key() -> dict[str, Column]:
    """Return the key expressions of a pair, ignoring case and padding in its names and URL."""
    return {
        name: col(name) if name == "abn" else normalized(name) for name in PAIR_COLUMNS
    }


def _filter_labelled_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("is_match").isNotNull())


def _get_latest_labels(reviews: DataFrame) -> DataFrame:
    return keep_greatest(
        _filter_labelled_reviews(reviews).withColumns(_pair_key()),
        PAIR_COLUMNS,
        ["reviewed_at", "review_id", "is_match"],
    )


def evaluate_thresholds(reviews: DataFrame, max_edits: int = 5) -> DataFrame:
    """Compute confusion counts, precision and recall per threshold against each pair's latest label."""
    distance = levenshtein("entity_name", "company_name", max_edits)
    labels = _get_latest_labels(reviews).withColumn("distance", distance)
    is_match = col("is_match")

    def is_predicted(threshold: int) -> Column:
        return col("distance").between(0, threshold)

    counts = aggregate_per_threshold(
        labels,
        max_edits,
        true_positives=lambda threshold: count_if(is_predicted(threshold) & is_match),
        false_positives=lambda threshold: count_if(is_predicted(threshold) & ~is_match),
        false_negatives=lambda threshold: count_if(~is_predicted(threshold) & is_match),
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS match_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
    )


def sample_unreviewed(
    pairs: DataFrame, reviews: DataFrame, size: int = 100
) -> DataFrame:
    """Sample the ``size`` unlabelled pairs with the smallest SHA-256 key hash per edit distance.

    Sampling is deterministic, so an auditor can reproduce it with any tool. ``sample_weight``
    scales findings in the sample up to the stratum.

    The pairs are computed once, and each task counts its rows and keeps only the sample candidates.
    Only these and the few pairs that the Bloom filter flags as possibly labelled are joined to the labels.
    """
    pair_hash = digest(concat_ws("|", *_pair_key().values())).alias("lot")
    labelled_hashes = materialize(
        _filter_labelled_reviews(reviews).select(pair_hash).distinct()
    )
    hashed_pairs = with_pushdown_barrier(
        pairs.select(*PAIR_COLUMNS, "name_distance", expr("1L AS stands_for")),
        "lot",
        pair_hash,
    )
    candidates = _prefilter_sample_candidates(
        build_bloom_filter(labelled_hashes, ["lot"]).marked(hashed_pairs, "in_doubt"),
        size,
    )
    unlabelled = candidates.join(
        broadcast_if_small(labelled_hashes, _MAX_VERDICT_BYTES), "lot", "left_anti"
    )
    final_candidates = materialize(
        _prefilter_sample_candidates(
            unlabelled.withColumn("in_doubt", lit(False)), size
        )
    )

    stratum_sizes = final_candidates.groupBy("name_distance").agg(
        F.sum("stands_for").alias("stratum_size")
    )
    sample = top_n_per_group(
        final_candidates, ["name_distance"], _SAMPLE_ORDER, size, "draw"
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sample.join(broadcast(stratum_sizes), "name_distance").select(
        *PAIR_COLUMNS, "name_distance", "stratum_size", weight.alias("sample_weight")
    )


def _prefilter_sample_candidates(pairs: DataFrame, size: int) -> DataFrame:
    """Keep all ``in_doubt`` pairs, plus the top ``size`` other pairs per partition and distance.

    The ``stands_for`` counts of dropped pairs are added to their stratum's first pair, so sums stay exact.
    """
    sort_keys = [(name, "ascending") for name in _SAMPLE_ORDER]

    def take_top_n(stratum: pa.Table) -> pa.Table:
        top_rows = stratum.take(
            pc.sort_indices(stratum, sort_keys, null_placement="at_start")[
                : max(size, 1)
            ]
        )
        counts = top_rows["stands_for"].to_numpy().copy()
        counts[0] += pc.sum(stratum["stands_for"]).as_py() - counts.sum()
        column_index = top_rows.column_names.index("stands_for")
        return top_rows.set_column(
            column_index, top_rows.field(column_index), pa.array(counts)
        )

    def prefilter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        strata = {}
        for batch in batches:
            yield batch.filter(batch["in_doubt"])
            unlabelled = pa.table(batch.filter(pc.invert(batch["in_doubt"])))
            for distance in unlabelled["name_distance"].unique().to_pylist():
                new_rows = unlabelled.filter(
                    pc.equal(unlabelled["name_distance"], distance)
                )
                strata[distance] = take_top_n(
                    pa.concat_tables([strata[distance], new_rows])
                    if distance in strata
                    else new_rows
                )
        for stratum in strata.values():
            yield from stratum.to_batches()

    return pairs.mapInArrow(prefilter_partition, pairs.schema)


def decide_links(
    stages: Stages, reviews: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Assign a ``decision`` to each likely or reviewed pair of staged rows.

    A labelled pair is confirmed or rejected by its latest label. Any other pair is exact or pending.
    """
    register, web = stages.select(BUSINESS_COLUMNS, PAGE_COLUMNS).stored()
    labels = _get_latest_labels(reviews).select(*PAIR_COLUMNS, "review_id", "is_match")
    # Each join replaces the normalized join keys with the original staged values.
    for staged, columns in ((register, BUSINESS_COLUMNS), (web, PAGE_COLUMNS)):
        keyed = staged.select(
            *(_pair_key()[name].alias(name) for name in columns),
            struct(*columns).alias("staged")
        )
        labels = skew_join(keyed, labels, columns, sparse=True)
        labels = labels.drop(*columns).select("*", "staged.*").drop("staged")
    labels = materialize(labels)

    likely = likely_pairs(register, web, max_edits).select(
        *PAIR_COLUMNS, "name_distance"
    )
    likely = likely.join(
        broadcast_if_small(labels, _MAX_VERDICT_BYTES), list(PAIR_COLUMNS), "left"
    )
    over_threshold = labels.filter(
        levenshtein(normalized("entity_name"), normalized("company_name"), max_edits)
        < 0
    )
    decision = (
        when(col("is_match"), "confirmed")
        .when(~col("is_match"), "rejected")
        .when(col("name_distance") == 0, "exact")
        .otherwise("pending")
    )
    pairs = likely.unionByName(over_threshold, allowMissingColumns=True)
    return pairs.select(
        *PAIR_COLUMNS, "name_distance", "review_id", decision.alias("decision")
    )


def match_rule_evaluation(
    spark: SparkSession, data_dir: str, max_edits: int = 5
) -> DataFrame:
    """Report precision and recall of each edit-distance threshold against the manual review labels."""
    return evaluate_thresholds(read_table(spark, data_dir, "match_reviews"), max_edits)


def review_sample(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, size: int = 100
) -> DataFrame:
    """Return a deterministic sample of unlabelled likely matches, stratified by edit distance."""
    pairs = likely_pairs(
        *Stages.read(spark, data_dir, run_time, sift_smallest).select(
            BUSINESS_COLUMNS, PAGE_COLUMNS
        )
    )
    return sample_unreviewed(pairs, read_table(spark, data_dir, "match_reviews"), size)


def reviewed_presence(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Override matches with review labels and publish the confirmed and exact ones as ``accepted_links``."""
    stages = Stages.read(spark, data_dir, run_time)
    reviews = read_table(spark, data_dir, "match_reviews")
    publisher = ParquetPublisher(spark, destination)
    decisions = publisher.publish(
        "link_decisions", lambda: decide_links(stages, reviews)
    )
    publisher.publish(
        "accepted_links", lambda: decisions.filter("decision IN ('confirmed', 'exact')")
    )
    return decisions

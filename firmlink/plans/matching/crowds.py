"""Match counts that avoid a many-to-many join explosion on high-frequency names (hot keys).

Businesses that share a hot name form a group, identified by the ``crowd`` column, and that name's
matches are computed once per group. Only matches on a member's other names are computed per business.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from firmlink.operators.sizing import reusable
from firmlink.operators.skew import skew_join
from firmlink.plans.models.dimensions import exact_pairs
from firmlink.plans.models.staging import NAME
from firmlink.session import CROWD_ROWS


class Crowds(NamedTuple):
    """Register rows split by the hot names in ``names``; ``exist`` is true if there are any.

    ``members`` has one row per business with a hot name, with its most frequent name as ``crowd``.
    ``others`` has all remaining rows, with their business's ``crowd`` or null.
    """

    exist: bool
    names: DataFrame
    members: DataFrame
    others: DataFrame

    @classmethod
    def split(cls, register: DataFrame) -> "Crowds":
        """Split distinct register rows by hot name. The non-name columns must identify a business."""
        register, key_columns = reusable(register), register.drop(NAME).columns
        names = reusable(
            register.groupBy(NAME)
            .count()
            .filter(col("count") > CROWD_ROWS.of(register.sparkSession))
        )
        if names.isEmpty():
            others = register.withColumn("crowd", lit(None).cast("string"))
            return cls(
                False, names.filter("false"), others.drop(NAME).filter("false"), others
            )
        most_frequent_name = F.min(struct(-col("count"), NAME))[NAME].alias("crowd")
        members = reusable(
            skew_join(register, names, NAME)
            .groupBy(*key_columns)
            .agg(most_frequent_name)
        )
        tagged = skew_join(register, members, key_columns, "left")
        return cls(
            True, names, members, tagged.filter(~col("crowd").eqNullSafe(col(NAME)))
        )

    def reached(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows with a hot name and rename the name column to ``crowd``."""
        return skew_join(df, self.names, NAME, "left_semi").withColumnRenamed(
            NAME, "crowd"
        )


def count_businesses(register: DataFrame, targets: DataFrame) -> DataFrame:
    """Join two deduplicated DataFrames on name and count the distinct ``abn`` values.

    Return one row for each combination of the other columns, with ``abn_count`` and the
    minimum ``abn``.
    """
    group_columns = register.drop(NAME, "abn").columns
    skew_split = Crowds.split(register)
    if skew_split.exist:
        targets = reusable(targets)
    partial_counts = (
        exact_pairs(skew_split.others, targets)
        .drop(NAME)
        .distinct()
        .withColumn("abn_count", lit(1))
    )
    aggs = F.sum("abn_count").alias("abn_count"), F.min("abn").alias("abn")
    if skew_split.exist:
        hot_targets = skew_split.reached(targets)
        hot_counts = (
            skew_split.members.withColumn("abn_count", lit(1))
            .groupBy("crowd", *group_columns)
            .agg(*aggs)
        )
        individual_counts = skew_join(
            partial_counts, hot_targets, hot_targets.columns, "left_anti"
        )
        partial_counts = individual_counts.unionByName(
            skew_join(hot_targets, hot_counts, "crowd")
        )
    return partial_counts.groupBy(*group_columns, *targets.drop(NAME).columns).agg(
        *aggs
    )

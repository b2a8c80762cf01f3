"""Logistic regression over named numeric columns, trained with MLlib and scored as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Table

_INTERCEPT = "(intercept)"

# Round for reproducibility: partial sums are added in task completion order, which affects only trailing digits.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model whose log-odds are ``intercept`` plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, training_data: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Train on the boolean ``label_col``. Return an intercept-only model unless both classes are present."""
        feature_array = array(*(col(name).cast("double") for name in feature_cols))
        training_data = materialize(
            training_data.select(
                feature_array.alias("values"), col(label_col).cast("int")
            )
        )
        class_counts = dict(training_data.groupBy(label_col).count().collect())
        if len(class_counts) < 2:
            return cls(
                log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
            )
        estimator = LogisticRegression(
            labelCol=label_col, regParam=0.005, maxIter=50, tol=1e-4
        )
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("values"))
        )
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DIGITS), dict(zip(feature_cols, weights))
        )

    @classmethod
    def load(cls, table: Table) -> "LogisticModel":
        weights = dict(table.read().collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with one human-readable (``feature``, ``weight``) row per coefficient."""
        coefficients = {_INTERCEPT: self.intercept} | self.weights
        arrow_table = pa.table(
            {"feature": list(coefficients), "weight": list(coefficients.values())}
        )
        table.replace(table.spark.createDataFrame(arrow_table).coalesce(1))

    def probability(self) -> Column:
        terms = (
            col(name).cast("double") * weight
            for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

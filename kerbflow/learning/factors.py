"""A multiplicative model for speeds, durations, counts and rates: the global mean times one factor per feature.

The model is log-linear and fitted one feature at a time. A feature value's factor is the ratio of its summed
labels to its summed current predictions, shrunk towards 1 for small samples. Each step is one aggregation
and factor tables stay distributed, so high-cardinality features such as device id are supported.
Fitting is deterministic and independent of how the input is partitioned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from kerbflow.scratch import materialize


@dataclass(frozen=True)
class FactorModel:
    """A fitted model: the label ``mean`` (``None`` without training data) and one factor table per feature."""

    mean: float | None
    tables: Sequence[DataFrame] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        features: Mapping[tuple[str, ...], float],
    ) -> "FactorModel":
        """Fit the model to a non-negative label.

        ``features`` maps each column, or combination of columns, to its smoothing weight: the number of examples
        at which a value's data and the prior are weighted equally. ``examples`` is scanned once per feature, so
        it should be materialized.
        """
        model = cls(examples.agg(avg(label_col)).first()[0])
        if not model.mean:
            return model
        for columns, smoothing_weight in features.items():
            prior = smoothing_weight * model.mean
            factor = (F.sum(label_col) + prior) / (F.sum("_expected") + prior)
            table = (
                model.predict(examples, "_expected")
                .groupBy(*columns)
                .agg(factor.alias("_factor"))
            )
            model = cls(model.mean, [*model.tables, materialize(table, "factors")])
        return model

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column ``name``. Null or unseen feature values get a factor of 1."""
        predictions = df.withColumn(name, lit(self.mean).cast("double"))
        for table in self.tables:
            adjusted = (col(name) * coalesce("_factor", lit(1.0))).alias(name)
            predictions = predictions.join(table, table.columns[:-1], "left").select(
                *df.columns, adjusted
            )
        return predictions

"""Linear models trained with Spark ML, saved as a one-row table, and scored with a native column expression.

Each feature is a SQL expression, with nulls imputed as 0. A saved model lists the features and their weights, so
it can be audited with SQL, and scoring stays within Spark's code generation.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.lake import Batch, Lake
from tallyhouse.session import checkpoint, run_with_metrics

# Each training iteration launches one task per partition, so small training sets use few partitions.
EXAMPLES_PER_TASK = 50_000


class LinearModel(NamedTuple):
    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def load(cls, lake: Lake, name: str, batch_id: str) -> "LinearModel":
        """Load the model version saved by the given batch."""
        return cls(*lake.model(name).read(as_of=batch_id).first())

    def save(self, lake: Lake, name: str, batch: Batch) -> "LinearModel":
        """Save the model unless this batch has already saved a version, and return the saved version."""
        model_df = lake.spark.range(1, numPartitions=1).select(
            F.lit(list(self.features)).cast("array<string>").alias("features"),
            F.lit(list(self.weights)).cast("array<double>").alias("weights"),
            F.lit(self.intercept).alias("intercept"),
        )
        lake.model(name).overwrite(model_df, batch.id)
        return self.load(lake, name, batch.id)

    def prediction(self) -> Column:
        weighted_features = zip(self.weights, self.features, strict=True)
        terms = [
            f"{weight!r}d * {_feature_sql(feature)}"
            for weight, feature in weighted_features
        ]
        return F.expr(" + ".join([f"{self.intercept!r}d", *terms]))

    def probability(self) -> Column:
        """Return the positive-class probability of a logistic model."""
        return 1 / (1 + F.exp(-self.prediction()))


def fit_logistic(
    train_df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: Column,
    penalty: float,
) -> LinearModel:
    """Fit a logistic regression to a boolean label. ``id_col`` identifies the entity each example describes.

    If either class is missing from the training data, the model always predicts the smoothed base rate.
    """
    train_df, label_stats = _prepare_training_data(train_df, id_col, features, label)
    if label_stats["low"] == label_stats["high"]:
        n_positives = label_stats["n"] if label_stats["low"] else 0
        return LinearModel(
            [], [], math.log((n_positives + 1) / (label_stats["n"] - n_positives + 1))
        )
    model = LogisticRegression(regParam=penalty, maxIter=30).fit(train_df)
    return LinearModel(features, model.coefficients.toArray().tolist(), model.intercept)


def fit_least_squares(
    train_df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: Column,
    penalty: float,
) -> LinearModel:
    """Fit a linear regression in one pass. With fewer than two distinct labels, the model predicts a constant."""
    train_df, label_stats = _prepare_training_data(train_df, id_col, features, label)
    if label_stats["low"] == label_stats["high"]:
        return LinearModel([], [], label_stats["low"] or 0.0)
    model = LinearRegression(regParam=penalty, solver="normal").fit(train_df)
    return LinearModel(features, model.coefficients.toArray().tolist(), model.intercept)


def build_feature_array(features: Sequence[str]) -> Column:
    """Build the ``features`` array column from the feature expressions."""
    return F.expr(f"array({', '.join(map(_feature_sql, features))}) AS features")


def with_feature_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))


def repartition_for_training(train_df: DataFrame, n_examples: int) -> DataFrame:
    """Repartition and sort by all columns, so the model does not depend on upstream partitioning or row order."""
    partitioned_df = train_df.repartition(
        n_examples // EXAMPLES_PER_TASK + 1, *train_df.columns
    )
    return with_feature_vectors(partitioned_df.sortWithinPartitions(*train_df.columns))


def _feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


def _prepare_training_data(
    train_df: DataFrame, id_col: str, features: Sequence[str], label: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint and vectorize the training data, and return it with the label count, minimum and maximum."""
    train_df = train_df.select(
        id_col, build_feature_array(features), label.cast("double").alias("label")
    )
    train_df, label_stats = run_with_metrics(
        checkpoint, train_df, n=F.count("*"), low=F.min("label"), high=F.max("label")
    )
    return repartition_for_training(train_df, label_stats["n"]), label_stats

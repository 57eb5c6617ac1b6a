"""Behavioural segmentation: k-means on log-transformed, standardised customer features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.features import COUNT, HIGH_VALUE_COUNT, LARGEST, MEAN, VOLUME
from tallyhouse.models.linear import (
    repartition_for_training,
    build_feature_array,
    with_feature_vectors,
)
from tallyhouse.session import checkpoint, run_with_metrics

CLUSTERS_TABLE = "grupos_comportamento"
FEATURE_COLUMNS = (COUNT, VOLUME, MEAN, LARGEST, HIGH_VALUE_COUNT)


def assign_clusters(
    lake: Lake, features: DataFrame, batch: Batch, k: int = 5
) -> DataFrame:
    """Write the ``cluster`` and ``distance`` to its centroid for each customer with a non-null id.

    The saved model has one row per cluster, with each feature's ``centre`` and the ``offset`` and ``scale`` used to
    standardise it.
    """
    scaled_df, n_rows, scaling_params = _standardise_features(
        features.where("id_cliente IS NOT NULL")
    )
    if n_rows:
        kmeans = KMeans(k=k, seed=0, maxIter=30, tol=1e-2, predictionCol="cluster")
        scaled_df = scaled_df.select("*", build_feature_array(FEATURE_COLUMNS))
        clustered_df = kmeans.fit(
            repartition_for_training(scaled_df, n_rows)
        ).transform(with_feature_vectors(scaled_df))
    else:
        clustered_df = scaled_df.withColumn("cluster", F.lit(0))

    centroids_df = clustered_df.groupBy("cluster").agg(
        *(F.avg(name).alias(f"centre_{name}") for name in FEATURE_COLUMNS)
    )
    model_df = centroids_df.withColumns(
        {name: F.lit(value) for name, value in scaling_params.items()}
    )
    model_df = lake.model(CLUSTERS_TABLE).overwrite(model_df, batch.id)
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in FEATURE_COLUMNS
    )
    assignments_df = clustered_df.join(F.broadcast(model_df), "cluster")
    assignments_df = assignments_df.selectExpr(
        "id_cliente",
        "bigint(cluster) AS cluster",
        f"sqrt({squared_distance}) AS distance",
    )
    return lake.gold(CLUSTERS_TABLE).overwrite(assignments_df, batch.id)


def _standardise_features(
    features: DataFrame,
) -> tuple[DataFrame, int, dict[str, float]]:
    """Return the log features scaled to zero mean and unit variance, the row count and the scaling parameters."""
    scaling_aggs = {}
    for name in FEATURE_COLUMNS:
        log_value = F.log1p(name)
        scaling_aggs[f"offset_{name}"] = F.zeroifnull(F.avg(log_value))
        scaling_aggs[f"scale_{name}"] = F.when(
            F.min(log_value) < F.max(log_value), 1 / F.stddev_pop(log_value)
        ).otherwise(0.0)
    checkpointed_df, metrics = run_with_metrics(
        checkpoint,
        features.select("id_cliente", *FEATURE_COLUMNS),
        n=F.count("*"),
        **scaling_aggs,
    )
    scaled_columns = {
        name: (F.log1p(name) - metrics[f"offset_{name}"]) * metrics[f"scale_{name}"]
        for name in FEATURE_COLUMNS
    }
    return checkpointed_df.withColumns(scaled_columns), metrics.pop("n"), metrics

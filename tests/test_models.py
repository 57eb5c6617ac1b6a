"""Check that models beat simple baselines on holdout periods, avoid data leakage, and handle dirty or empty feeds."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import anomaly, fraud
from tallyhouse.models.linear import LinearModel, fit_least_squares, fit_logistic
from tallyhouse.plans import common, learning, sql, streams
from tallyhouse.plans.learning import SCORING_CUTOFF
from tests.support import assert_same_rows, batch, database, frame, to_sorted_tuples

PREDICTION_COLUMNS = {
    learning.fraud_classifier: "fraud_score",
    learning.transaction_anomaly_model: "anomaly_score",
    learning.inactivity_prediction: "inactive_probability",
    learning.customer_volume_forecast: "forecast_volume",
    learning.customer_behaviour_clusters: "distance",
    streams.stream_fraud_scoring: "fraud_score",
}


def select(data_dir: str, query: str) -> pd.DataFrame:
    return database(data_dir).sql(sql.with_shared_definitions(query)).df()


def compute_roc_auc(labelled_pdf: pd.DataFrame, score_col: str) -> float:
    is_fraud = labelled_pdf["verdict"].astype(bool)
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (
        labelled_pdf[score_col].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def load_scoring_transactions(data_dir: str) -> pd.DataFrame:
    from_clause = "trusted LEFT JOIN verdicts USING (id_transacao)"
    return select(
        data_dir,
        f"SELECT id_transacao, amount, verdict FROM {from_clause} WHERE day >= '{SCORING_CUTOFF}'",
    )


def join_ground_truth(
    scores, ground_truth_pdf: pd.DataFrame, join_key: str
) -> pd.DataFrame:
    """Assert that each expected row was scored once, then join the ground truth and return the labelled rows."""
    scores = scores.toPandas()
    assert sorted(scores[join_key]) == sorted(ground_truth_pdf[join_key])
    return scores.merge(ground_truth_pdf, on=join_key).dropna(subset="verdict")


def test_fraud_classifier_beats_amount_baseline_auc(spark, medium_dir):
    labelled_pdf = join_ground_truth(
        learning.fraud_classifier(spark, medium_dir),
        load_scoring_transactions(medium_dir),
        "id_transacao",
    )
    assert (
        compute_roc_auc(labelled_pdf, "fraud_score")
        >= compute_roc_auc(labelled_pdf, "amount") + 0.1
    )


def test_streaming_fraud_model_beats_amount_baseline_auc(spark, medium_dir):
    from_clause = f"judged LEFT JOIN verdicts USING (id_transacao) WHERE is_valid AND data_lote > '{SCORING_CUTOFF}'"
    ground_truth_pdf = select(
        medium_dir, f"SELECT DISTINCT seq, amount, verdict FROM {from_clause}"
    )
    labelled_pdf = join_ground_truth(
        streams.stream_fraud_scoring(spark, medium_dir), ground_truth_pdf, "seq"
    )
    assert (
        compute_roc_auc(labelled_pdf, "fraud_score")
        >= compute_roc_auc(labelled_pdf, "amount") + 0.1
    )


def test_anomaly_model_detects_fraud_without_labels(spark, medium_dir):
    scores_df = learning.transaction_anomaly_model(spark, medium_dir).drop("verdict")
    labelled_pdf = join_ground_truth(
        scores_df, load_scoring_transactions(medium_dir), "id_transacao"
    )
    assert compute_roc_auc(labelled_pdf, "anomaly_score") > max(
        0.6, compute_roc_auc(labelled_pdf, "amount")
    )


def test_future_data_does_not_leak_into_scores(spark, lake, small_dir):
    transactions_df = common.materialize_trusted_transactions(
        spark, small_dir, "id_transacao", *fraud.INPUT_COLUMNS
    )
    reviews_df = common.read_fraud_reviews(spark, small_dir)
    before_october = "date(data_transacao) < '2024-10-01'"
    truncated_inputs = transactions_df.where(before_october), reviews_df.where(
        f"date(data_analise) < '{SCORING_CUTOFF}'"
    )

    scores = []
    for batch_number, (input_df, labels_df) in enumerate(
        [(transactions_df, reviews_df), truncated_inputs], start=1
    ):
        supervised_df = fraud.train_and_score(
            lake, input_df, labels_df, SCORING_CUTOFF, batch(batch_number)
        ).scores
        unsupervised_df = anomaly.fit_and_score(
            lake, input_df, SCORING_CUTOFF, batch(batch_number)
        )
        joined_df = (
            supervised_df.where(before_october)
            .join(unsupervised_df, "id_transacao")
            .orderBy("id_transacao")
        )
        scores.append(joined_df.select("fraud_score", "anomaly_score").toPandas())
    assert len(scores[0]) > 100
    pd.testing.assert_frame_equal(*scores, rtol=1e-6)


def test_inactivity_model_beats_base_rate_brier_score(spark, medium_dir):
    predictions = learning.inactivity_prediction(spark, medium_dir)
    ground_truth_query = """
        SELECT id_cliente, DATE '2024-10-01' - max(day) FILTER (day < '2024-10-01') AS days_idle,
               NOT bool_or(day - DATE '2024-10-01' BETWEEN 0 AND 89)
        FROM trusted WHERE id_cliente IS NOT NULL GROUP BY ALL HAVING days_idle IS NOT NULL"""
    assert_same_rows(
        predictions.drop("inactive_probability"),
        select(medium_dir, ground_truth_query).itertuples(index=False),
    )
    predictions = predictions.toPandas()
    base_rate = predictions["went_inactive"].mean()
    assert (
        (predictions["inactive_probability"] - predictions["went_inactive"]) ** 2
    ).mean() <= 0.75 * base_rate * (1 - base_rate)


def test_volume_forecast_beats_moving_average(spark, medium_dir):
    forecast_df = learning.customer_volume_forecast(spark, medium_dir)
    ground_truth_query = """
        SELECT id_cliente, sum(if(mes = '2024-12-01', amount, 0))::DOUBLE,
               sum(if(mes BETWEEN '2024-09-01' AND '2024-11-01', amount, 0))::DOUBLE / 3
        FROM trusted WHERE id_cliente IS NOT NULL GROUP BY ALL HAVING min(day) < '2024-12-01'"""
    assert_same_rows(
        forecast_df.drop("forecast_volume"),
        select(medium_dir, ground_truth_query).itertuples(index=False),
    )
    log_volumes = np.log1p(forecast_df.drop("id_cliente").toPandas())
    rmsle = (
        log_volumes.sub(log_volumes["actual_volume"], axis="rows")
        .pow(2)
        .mean()
        .pow(0.5)
    )
    assert rmsle["forecast_volume"] <= 0.95 * rmsle["baseline_volume"]


def test_clusters_have_lower_inertia_than_volume_quintiles(spark, medium_dir):
    customers_pdf = select(
        medium_dir,
        "SELECT * EXCLUDE data_ultima_transacao FROM features WHERE id_cliente IS NOT NULL",
    )
    log_features = np.log1p(
        customers_pdf.sort_values(
            ["volume_total_transacionado", "id_cliente"]
        ).set_index("id_cliente")
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assignments_pdf = (
        learning.customer_behaviour_clusters(spark, medium_dir)
        .toPandas()
        .set_index("id_cliente")
    )
    assert sorted(assignments_pdf.index) == sorted(points.index)
    assignments_pdf = assignments_pdf.loc[points.index]

    def compute_squared_distances(groups) -> pd.Series:
        return (
            (points - points.groupby(groups).transform("mean"))
            .pow(2)
            .sum(axis="columns")
        )

    centroids = points.groupby(assignments_pdf["cluster"]).mean()
    nearest_centroid = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and (nearest_centroid == assignments_pdf["cluster"]).mean() >= 0.95
    )
    assert np.allclose(
        assignments_pdf["distance"] ** 2,
        compute_squared_distances(assignments_pdf["cluster"]),
    )
    quintiles = np.arange(len(points)) * 5 // len(points)
    assert (assignments_pdf["distance"] ** 2).sum() <= 0.9 * compute_squared_distances(
        quintiles
    ).sum()


@pytest.mark.parametrize("feeds", ["rough_dir", "empty_dir"])
def test_predictions_are_finite_on_dirty_and_empty_feeds(request, spark, feeds):
    data_dir = request.getfixturevalue(feeds)
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda job: to_sorted_tuples(
                job(spark, data_dir).select(PREDICTION_COLUMNS[job])
            ),
            PREDICTION_COLUMNS,
        )
    for job, predictions in zip(PREDICTION_COLUMNS, results, strict=True):
        assert bool(predictions) == (feeds == "rough_dir"), job.__name__
        assert all(0 <= value < math.inf for (value,) in predictions), job.__name__


def test_models_are_versioned_by_batch(spark, lake):
    train_df = frame(
        spark,
        "id int, x int, y double",
        [(1, 0, 1.0), (2, None, 1.0), (3, 1, -1.0), (4, 2, -3.0)],
    )
    fit_least_squares(train_df, "id", ["x"], F.col("y"), penalty=0).save(
        lake, "line", batch(1)
    )
    fit_logistic(train_df, "id", ["x"], F.lit(False), penalty=0).save(
        lake, "line", batch(2)
    )
    linear_model, constant_model = (
        LinearModel.load(lake, "line", batch_id) for batch_id in ("b1", "b2")
    )
    assert_same_rows(train_df.select(linear_model.prediction()), train_df.select("y"))
    assert_same_rows(train_df.select(constant_model.probability()), [(1 / 6,)] * 4)

"""Unsupervised anomaly scoring of a transaction's amount, hour and pace (velocity) relative to its channel.

The model is one histogram per channel and signal, as in Goldstein and Dengel, "Histogram-based Outlier
Score" (2012). A transaction's score is the total surprisal, -ln p, of its three signals. Fitting takes a
single aggregation, and the model has a fixed size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.lake import Batch, Lake
from tallyhouse.models import signals
from tallyhouse.session import checkpoint

MODEL, SCORES = "anomalias", "pontuacoes_anomalia"

N_BINS = 24
N_CHANNELS = len(signals.CHANNELS) + 1

# Bin expression per signal. For amount and pace only high bins are anomalous, so p is the inclusive upper-tail probability.
BIN_EXPRESSIONS = {
    "amount": "3 * deviations + 4",
    "pace": "2 * haste + 2",
    "hour": "hour",
}
ONE_SIDED_SIGNALS = ("amount", "pace")


def fit_and_score(
    lake: Lake, transactions: DataFrame, cutoff: date, batch: Batch
) -> DataFrame:
    """Fit on transactions before ``cutoff`` and write an ``anomaly_score`` for each one on or after it."""
    binned_df = signals.with_prior_profile_deviation(transactions).select(
        "id_transacao",
        "id_cliente",
        (F.col("data_transacao") < timestamp_literal(cutoff)).alias("is_past"),
        F.zeroifnull(
            F.array_position(F.lit(list(signals.CHANNELS)), F.col("canal_transacao"))
        ).alias("channel"),
        *(
            F.expr(f"int(least(greatest({bin_expr}, 0), {N_BINS - 1})) AS {name}")
            for name, bin_expr in BIN_EXPRESSIONS.items()
        ),
    )
    binned_df = checkpoint(binned_df)
    model_df = lake.model(MODEL).overwrite(
        _compute_surprisal(binned_df.where("is_past")), batch.id
    )
    score = sum(F.col(f"{name}_surprise")[F.col(name)] for name in BIN_EXPRESSIONS)
    scored_df = binned_df.where("NOT is_past").join(F.broadcast(model_df), "channel")
    scored_df = scored_df.select(
        "id_transacao", "id_cliente", score.alias("anomaly_score")
    )
    return lake.gold(SCORES).overwrite(scored_df, batch.id)


def _compute_surprisal(binned_df: DataFrame) -> DataFrame:
    """Return one row per channel with each signal's surprisal by bin, using add-one smoothing."""
    channels_df = binned_df.sparkSession.range(N_CHANNELS, numPartitions=1).toDF(
        "channel"
    )
    all_bins_df = channels_df.withColumn("bin", F.explode(F.lit(list(range(N_BINS)))))
    smoothed_df = binned_df.select("channel", *BIN_EXPRESSIONS).union(
        all_bins_df.select("channel", *["bin"] * len(BIN_EXPRESSIONS))
    )
    counts_df = (
        smoothed_df.unpivot("channel", list(BIN_EXPRESSIONS), "signal", "bin")
        .groupBy("channel", "signal", "bin")
        .count()
    )

    histogram_window = Window.partitionBy("channel", "signal")
    upper_tail_count = F.sum("count").over(histogram_window.orderBy(F.desc("bin")))
    effective_count = F.when(
        F.col("signal").isin(*ONE_SIDED_SIGNALS), upper_tail_count
    ).otherwise(F.col("count"))
    surprisal_df = counts_df.withColumn(
        "surprise", F.log(F.sum("count").over(histogram_window) / effective_count)
    )

    def collect_surprisal_by_bin(name: str) -> Column:
        bin_entry = F.when(F.col("signal") == name, F.struct("bin", "surprise"))
        return F.sort_array(F.collect_list(bin_entry))["surprise"].alias(
            f"{name}_surprise"
        )

    return surprisal_df.groupBy("channel").agg(
        *map(collect_surprisal_by_bin, BIN_EXPRESSIONS)
    )

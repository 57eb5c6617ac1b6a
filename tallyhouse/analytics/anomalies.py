"""Detection of unusual transaction amounts against several per-customer baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.functions.money import exceeds_mean, mean, rounded_ratio, sample_stddev
from tallyhouse.operators.joins import broadcast_if_small, lookup, semi_join, anti_join
from tallyhouse.operators.ordered import prepare_ordered_rows, total
from tallyhouse.policy import ANOMALY_FACTOR, MIN_HISTORY
from tallyhouse.session import checkpoint, materialize, run_with_metrics

# Maximum number of amounts per customer that ``compute_trimmed_baselines`` collects into an array.
MAX_AMOUNTS_IN_ROW = 50_000

TRIM_STATE_SCHEMA = """struct<
    n: bigint, total: decimal(25,2), largest: decimal(15,2), n_rounds: bigint,
    n_at_start: bigint, total_at_start: decimal(25,2)>"""


def compute_customer_totals(transactions: DataFrame) -> DataFrame:
    """Compute the count (``n``), sum (``total``) and maximum (``largest``) of each customer's amounts."""
    return transactions.groupBy("id_cliente").agg(*_total_aggregates())


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.sum("valor_transacao").alias("total"),
        F.max("valor_transacao").alias("largest"),
    ]


def is_unusual(
    factor: int = ANOMALY_FACTOR, amount_column: str = "valor_transacao"
) -> Column:
    """Check whether an amount exceeds ``factor`` times the mean derived from the ``total`` and ``n`` columns."""
    return exceeds_mean(F.col(amount_column), factor, F.col("total"), F.col("n"))


def compute_amount_stats(transactions: DataFrame) -> DataFrame:
    """Compute each customer's mean amount and sample standard deviation (exactly 0 for equal amounts)."""
    count = F.count("*")
    all_equal = (count > 1) & (F.min("valor_transacao") == F.max("valor_transacao"))
    return transactions.groupBy("id_cliente").agg(
        count.alias("n_transactions"),
        mean(F.sum("valor_transacao"), count).alias("media_historica"),
        F.when(all_equal, 0.0)
        .otherwise(F.stddev_samp("valor_transacao"))
        .alias("desvio_padrao"),
    )


def find_above_mean(transactions: DataFrame, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Find transactions above ``factor`` times the customer's overall mean, sorted by descending ratio to it."""
    with_customer = transactions.where("id_cliente IS NOT NULL")
    return (
        lookup(
            with_customer,
            compute_customer_totals(with_customer),
            ["id_cliente"],
            "inner",
        )
        .where(is_unusual(factor))
        .select(
            "id_transacao",
            "id_cliente",
            "data_transacao",
            "valor_transacao",
            mean(F.col("total"), F.col("n")).alias("media_historica"),
            rounded_ratio(F.col("valor_transacao") * F.col("n"), F.col("total")).alias(
                "fator_desvio"
            ),
        )
        .orderBy(F.desc("fator_desvio"))
    )


def find_above_prior_mean(
    transactions: DataFrame,
    factor: int = ANOMALY_FACTOR,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Find transactions above ``factor`` times the mean of the customer's strictly earlier amounts."""
    columns = ["id_transacao", "id_cliente", "data_transacao", "valor_transacao"]
    with_customer = transactions.where("id_cliente IS NOT NULL").select(
        *columns, epoch_micros("data_transacao").alias("at")
    )
    amount, n = F.col("valor_transacao"), F.col("n")
    history = prepare_ordered_rows(
        with_customer, ["id_cliente"], ["at"], ties=True
    ).before(n=total(F.lit(1)), total=total(amount), squares=total(amount * amount))
    return (
        history.rows()
        .where((n >= min_history) & is_unusual(factor))
        .select(
            *columns,
            n.alias("n_prior"),
            mean(F.col("total"), n).alias("prior_mean"),
            sample_stddev(n, F.col("total"), F.col("squares")).alias("prior_stddev"),
        )
        .withColumn(
            "z_score", F.try_divide(amount - F.col("prior_mean"), "prior_stddev")
        )
    )


def compute_trimmed_baselines(
    transactions: DataFrame,
    factor: int = ANOMALY_FACTOR,
    max_in_row: int = MAX_AMOUNTS_IN_ROW,
) -> DataFrame:
    """Compute each customer's baseline statistics after iteratively removing outliers until none remain.

    Customers with at most ``max_in_row`` transactions are processed in one shuffle. The few larger ones
    need one distributed aggregation per trimming round, over their own rows only.
    """
    amounts = transactions.where("id_cliente IS NOT NULL").select(
        "id_cliente", "valor_transacao"
    )
    large_customers = compute_customer_totals(amounts).where(F.col("n") > max_in_row)
    large_customers, metrics = run_with_metrics(
        materialize, large_customers, customers=F.count("*")
    )
    large_customer_ids = broadcast_if_small(
        large_customers.select("id_cliente"), metrics["customers"]
    )
    trimmed = _trim_in_row(
        anti_join(amounts, large_customer_ids, ["id_cliente"]), factor
    )
    if metrics["customers"]:
        trimmed = trimmed.unionByName(
            _trim_iteratively(
                semi_join(amounts, large_customer_ids, ["id_cliente"]),
                large_customers,
                factor,
            )
        )
    return trimmed.select(
        "id_cliente",
        F.col("n").alias("n_kept"),
        (F.col("n_all") - F.col("n")).alias("n_removed"),
        mean(F.col("total"), F.col("n")).alias("baseline_mean"),
        F.col("largest").alias("max_kept"),
        "n_rounds",
    )


def _trim_in_row(amounts: DataFrame, factor: int) -> DataFrame:
    """Trim each customer's amounts in descending order, testing each against this round's mean, then the next's."""

    def update_state(state: Column, amount: Column) -> Column:
        def remove_amount(
            n_rounds: Column, n_at_start: Column, total_at_start: Column
        ) -> Column:
            fields = (
                state.n - 1,
                state.total - amount,
                state.largest,
                n_rounds,
                n_at_start,
                total_at_start,
            )
            return F.struct(*fields).cast(TRIM_STATE_SCHEMA)

        return (
            F.when(state.largest.isNotNull(), state)
            .when(
                exceeds_mean(amount, factor, state.total_at_start, state.n_at_start),
                remove_amount(state.n_rounds, state.n_at_start, state.total_at_start),
            )
            .when(
                exceeds_mean(amount, factor, state.total, state.n),
                remove_amount(state.n_rounds + 1, state.n, state.total),
            )
            .otherwise(state.withField("largest", amount))
        )

    sorted_amounts = F.sort_array(F.collect_list("valor_transacao"), asc=False).alias(
        "amounts"
    )
    initial_state = F.struct(
        "n", "total", F.lit(None), F.lit(0), F.lit(None), F.lit(None)
    ).cast(TRIM_STATE_SCHEMA)
    return (
        amounts.groupBy("id_cliente")
        .agg(sorted_amounts, *_total_aggregates())
        .select(
            "id_cliente",
            F.col("n").alias("n_all"),
            F.aggregate("amounts", initial_state, update_state).alias("kept"),
        )
        .select(
            "id_cliente",
            "n_all",
            "kept.n",
            "kept.total",
            "kept.largest",
            "kept.n_rounds",
        )
    )


def _trim_iteratively(amounts: DataFrame, totals: DataFrame, factor: int) -> DataFrame:
    """Re-aggregate the amounts within the current threshold until no customer's maximum exceeds it.

    Removing outliers can only lower the mean, so the current threshold alone determines which amounts remain.
    """
    amount_counts = checkpoint(
        amounts.groupBy("id_cliente", "valor_transacao").agg(
            F.count("*").alias("copies")
        )
    )
    aggregates = [
        "sum(copies) AS n",
        "sum(copies * valor_transacao) AS total",
        "max(valor_transacao) AS largest",
    ]
    baselines = totals.withColumns(
        {"n_all": F.col("n"), "n_rounds": F.lit(0).cast("long")}
    )
    has_outliers = is_unusual(factor, "largest")
    while True:
        baselines, metrics = run_with_metrics(
            checkpoint, baselines, n=F.count("*"), unsettled=F.count_if(has_outliers)
        )
        if not metrics["unsettled"]:
            return baselines
        thresholds = baselines.withColumn(
            "n_rounds", F.col("n_rounds") + has_outliers.cast("long")
        )
        baselines = (
            lookup(
                amount_counts,
                broadcast_if_small(thresholds, metrics["n"]),
                ["id_cliente"],
            )
            .where(~is_unusual(factor))
            .groupBy("id_cliente", "n_all", "n_rounds")
            .agg(*map(F.expr, aggregates))
        )

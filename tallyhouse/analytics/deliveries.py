"""Audits of delivered data: duplicates, corrections, rejects, late-arriving rows and lost or altered rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of, month_start_on_or_after
from tallyhouse.functions.hashing import fingerprint, row_hash
from tallyhouse.functions.money import sum_or_zero, to_money
from tallyhouse.layers.bronze import ROW_HASH
from tallyhouse.layers.silver import get_trusted_transactions, with_decimal_amount
from tallyhouse.operators import quality
from tallyhouse.operators.dedup import latest
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import prepare_ordered_rows
from tallyhouse.operators.quality import Rules
from tallyhouse.policy import FEED_RULES, TRANSACTION_RULES
from tallyhouse.session import checkpoint, materialize
from tallyhouse.sources.feeds import LOG_ORDER

INTEGRITY_RULES = {
    "customer_null": "id_cliente IS NULL",
    "customer_unknown": "id_cliente IS NOT NULL AND customer_found IS NULL",
    "account_null": "id_conta IS NULL",
    "account_unknown": "id_conta IS NOT NULL AND account_found IS NULL",
    "holder_mismatch": "id_cliente <> holder_id",
}


def count_redeliveries(raw_transactions: DataFrame) -> DataFrame:
    """Count the duplicate, missing-id, new, resent and corrected transaction rows in each delivery.

    Most ids appear only once, so their rows are new. Counting by id hash finds the repeated ids, and only their
    rows are fingerprinted and compared.
    """
    id_hash = F.xxhash64("id_transacao")
    repeated_hashes = (
        raw_transactions.groupBy(id_hash.alias("_digest"))
        .count()
        .where("count > 1")
        .select("_digest")
    )
    content_hash = F.unhex(
        fingerprint(raw_transactions.drop("id_transacao", *LOG_ORDER).schema)
    ).alias("content")
    distinct_rows = (
        raw_transactions.join(
            materialize(repeated_hashes), id_hash == F.col("_digest"), "left_semi"
        )
        .groupBy("id_transacao", *LOG_ORDER, content_hash)
        .agg(F.count("*").alias("copies"))
    )
    with_previous = (
        prepare_ordered_rows(checkpoint(distinct_rows), ["id_transacao"], LOG_ORDER)
        .previous("previous", ["content"])
        .rows()
    )
    has_id = F.isnotnull("id_transacao")
    is_unchanged = F.col("previous.content") == F.col("content")
    redelivery_counts = with_previous.groupBy("data_lote").agg(
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.sum(F.when(~has_id, F.col("copies") - 1)).alias("n_anonymous_repeats"),
        F.count_if(has_id & is_unchanged).alias("n_resent"),
        F.count_if(has_id & ~is_unchanged).alias("n_corrected"),
    )
    totals = raw_transactions.groupBy("data_lote").agg(
        F.count("*").alias("n_rows"), F.count("id_transacao").alias("n_ids")
    )
    return (
        totals.join(redelivery_counts, "data_lote", "left")
        .fillna(0)
        .withColumn("n_without_id", F.expr("n_rows - n_ids - n_anonymous_repeats"))
        .withColumn(
            "n_new",
            F.expr("n_rows - n_repeats - n_without_id - n_resent - n_corrected"),
        )
        .select(
            "data_lote",
            "n_rows",
            "n_repeats",
            "n_without_id",
            "n_new",
            "n_resent",
            "n_corrected",
        )
    )


def compute_reject_rates(
    feeds: Mapping[str, DataFrame],
    rules: Mapping[str, Rules] = FEED_RULES,
    lookback: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Compute each delivery's reject rate and alert above ``factor`` times that of the prior ``lookback`` deliveries."""

    def count_rejects(name: str) -> DataFrame:
        by_day = feeds[name].groupBy(F.lit(name).alias("table_name"), "data_lote")
        return by_day.agg(
            F.count("*").alias("n_rows"),
            F.count_if(~quality.passes(rules[name])).alias("n_rejected"),
        )

    baseline_window = (
        Window.partitionBy("table_name").orderBy("data_lote").rowsBetween(-lookback, -1)
    )
    n_rows = F.col("n_rows")
    n_rejected = F.col("n_rejected")
    baseline_rows = F.sum(n_rows).over(baseline_window)
    baseline_rejected = F.sum(n_rejected).over(baseline_window)
    exceeds_threshold = (
        n_rejected.cast("decimal(19)") * baseline_rows
        > baseline_rejected.cast("decimal(19)") * n_rows * factor
    )
    return reduce(DataFrame.union, map(count_rejects, feeds)).withColumns(
        {
            "reject_rate": n_rejected / n_rows,
            "baseline_rate": baseline_rejected / baseline_rows,
            "alert": exceeds_threshold.eqNullSafe(True),
        }
    )


def reconcile_layers(raw_transactions: DataFrame) -> DataFrame:
    """Count quarantined, trusted and superseded transaction rows per delivery, and sum the valid rows' amounts."""
    is_valid = quality.passes(TRANSACTION_RULES)
    bronze_totals = raw_transactions.groupBy("data_lote").agg(
        F.count("*").alias("n_bronze"),
        F.count_if(is_valid).alias("n_valid"),
        sum_or_zero(F.when(is_valid, to_money("valor_transacao"))).alias(
            "amount_valid"
        ),
    )
    trusted_totals = (
        get_trusted_transactions(raw_transactions)
        .groupBy("data_lote")
        .agg(
            F.count("*").alias("n_trusted"),
            F.sum("valor_transacao").alias("amount_trusted"),
        )
    )
    return (
        bronze_totals.join(trusted_totals, "data_lote", "left")
        .fillna(0)
        .selectExpr(
            "data_lote",
            "n_bronze",
            "n_bronze - n_valid AS n_quarantined",
            "n_trusted",
            "n_valid - n_trusted AS n_superseded",
            "amount_valid",
            "amount_trusted",
            "amount_valid - amount_trusted AS amount_superseded",
        )
    )


def compute_restatements(raw_transactions: DataFrame) -> DataFrame:
    """Compare each month's count and volume as of its close (the first day of the next month) with current values.

    Only a transaction's latest version as of each close can affect the totals. That version is effective from
    that close until the first close that includes a newer version.
    """
    valid_rows = raw_transactions.where(quality.passes(TRANSACTION_RULES)).withColumn(
        "known", month_start_on_or_after("data_lote")
    )
    versions = with_decimal_amount(
        latest(valid_rows, ["id_transacao", "known"], LOG_ORDER)
    )
    version_window = Window.partitionBy("id_transacao").orderBy("known")
    versions = versions.withColumn("replaced", F.lead("known").over(version_window))
    close_date = F.add_months(month_of("data_transacao"), 1)
    amount = F.col("valor_transacao")
    is_current = F.isnull("replaced")
    effective_at_close = (F.col("known") <= close_date) & (
        is_current | (F.col("replaced") > close_date)
    )
    return (
        versions.where(is_current | effective_at_close)
        .groupBy(month_of("data_transacao").alias("mes"))
        .agg(
            F.count_if(effective_at_close).alias("n_at_close"),
            sum_or_zero(F.when(effective_at_close, amount)).alias("volume_at_close"),
            F.count_if(is_current).alias("n_final"),
            sum_or_zero(F.when(is_current, amount)).alias("volume_final"),
        )
        .withColumn("volume_change", F.col("volume_final") - F.col("volume_at_close"))
    )


def diff_extracts(
    extracts: DataFrame, key: str, content_columns: Sequence[str]
) -> DataFrame:
    """Diff each full extract against the previous one, classifying keys as new, changed, same or missing."""
    with_key = extracts.where(F.isnotnull(key))
    current_hashes = latest(with_key, ["data_lote", key], ["seq"]).select(
        "data_lote",
        key,
        fingerprint(with_key.select(*content_columns).schema).alias("row_hash"),
    )
    # The array holds at most one entry per calendar day, so it stays small.
    extract_dates = with_key.agg(F.sort_array(F.collect_set("data_lote")).alias("days"))
    next_dates = extract_dates.selectExpr(
        "posexplode(days) AS (position, data_lote)", "days"
    ).selectExpr("data_lote", "get(days, position + 1) AS successor")
    previous_hashes = lookup(
        current_hashes, F.broadcast(next_dates.dropna()), ["data_lote"], "inner"
    ).select(
        F.col("successor").alias("data_lote"),
        key,
        F.col("row_hash").alias("previous_hash"),
    )
    status = (
        F.when(F.isnull("previous_hash"), "new")
        .when(F.isnull("row_hash"), "missing")
        .when(F.col("row_hash") == F.col("previous_hash"), "same")
        .otherwise("changed")
    )
    joined = current_hashes.join(previous_hashes, ["data_lote", key], "full")
    return joined.select(
        "data_lote", key, status.alias("status"), "row_hash", "previous_hash"
    )


def verify_bronze(
    source: DataFrame, bronze: DataFrame, report_columns: Sequence[str]
) -> DataFrame:
    """Find log positions whose bronze row no longer matches its hash (``altered``) or is missing (``lost``).

    ``report_columns`` lists the source columns to include with each finding.
    """
    hash_matches = row_hash(source.columns).eqNullSafe(F.col(ROW_HASH))
    hash_checks = bronze.groupBy("seq").agg(F.bool_and(hash_matches).alias("intact"))
    return (
        source.select("seq", *report_columns)
        .distinct()
        .join(hash_checks, "seq", "full")
        .where("intact IS NOT TRUE")
        .select(
            "seq",
            *report_columns,
            F.when(F.isnull("intact"), "lost").otherwise("altered").alias("finding")
        )
    )


def find_broken_references(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find transactions with a null or unknown customer or account, or an account held by a different customer."""
    customers = customers.selectExpr("id_cliente", "true AS customer_found")
    accounts = accounts.selectExpr(
        "id_conta", "id_cliente AS holder_id", "true AS account_found"
    )
    enriched = lookup(
        lookup(transactions, customers, ["id_cliente"]), accounts, ["id_conta"]
    )
    violations = quality.split(enriched, INTEGRITY_RULES).rejected.withColumnRenamed(
        quality.REJECTION_REASONS, "findings"
    )
    return violations.select(
        "id_transacao",
        "id_cliente",
        "id_conta",
        "holder_id",
        "valor_transacao",
        "findings",
    )

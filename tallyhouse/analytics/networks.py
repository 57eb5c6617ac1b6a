"""Graph analytics: identity resolution, transfer networks, risk propagation and fraud ring detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.alerts import get_latest_verdicts
from tallyhouse.functions.identity import normalise_email, normalise_tax_number
from tallyhouse.operators import graph
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import prepare_ordered_rows
from tallyhouse.policy import ALERT_AMOUNT, TRANSFER
from tallyhouse.session import checkpoint, materialize

TRANSFER_COLUMNS = (
    "id_transacao",
    "id_conta",
    "id_conta_contraparte",
    "data_transacao",
    "valor_transacao",
)


def filter_transfers(
    transactions: DataFrame, amount_threshold: int | None = None
) -> DataFrame:
    """Return transfers between two distinct, non-null accounts, optionally only those above ``amount_threshold``."""
    transfers = transactions.where(
        f"tipo_transacao = '{TRANSFER}' AND id_conta <> id_conta_contraparte"
    )
    if amount_threshold is not None:
        transfers = transfers.where(F.col("valor_transacao") > amount_threshold)
    return transfers.select(*TRANSFER_COLUMNS)


def with_fraud_flag(transfers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``is_fraud``, which is true if the latest analyst verdict confirmed the transfer as fraud."""
    with_verdicts = transfers.join(get_latest_verdicts(reviews), "id_transacao", "left")
    return with_verdicts.select(
        *transfers.columns, F.col("verdict").eqNullSafe(True).alias("is_fraud")
    )


def build_account_edges(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build one edge per payer and payee, with its transfer count, volume and confirmed fraud count."""
    return (
        with_fraud_flag(filter_transfers(transactions), reviews)
        .groupBy(
            F.col("id_conta").alias("src"), F.col("id_conta_contraparte").alias("dst")
        )
        .agg(
            F.count("*").alias("weight"),
            F.sum("valor_transacao").alias("volume"),
            F.count_if("is_fraud").alias("frauds"),
        )
    )


def find_identity_groups(customers: DataFrame) -> DataFrame:
    """Group current customers that are transitively linked by a shared tax number or email address.

    Customers sharing a match key are linked to the smallest customer id with that key rather than pairwise, so a
    placeholder email shared by millions produces only one edge per customer.
    """
    match_keys = F.explode(
        F.array_compact(F.array(normalise_tax_number("cpf"), normalise_email("email")))
    )
    customer_keys = customers.select(
        F.col("id_cliente").alias("src"), match_keys.alias("key")
    )
    edges = lookup(
        customer_keys,
        customer_keys.groupBy("key").agg(F.min("src").alias("dst")),
        ["key"],
    )
    members = graph.connected_components(edges).toDF("id_cliente", "group_id")
    with_sizes = lookup(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
    return customers.join(with_sizes, "id_cliente", "left").selectExpr(
        "id_cliente",
        "coalesce(group_id, id_cliente) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_transfer_networks(
    transactions: DataFrame, amount_threshold: int = ALERT_AMOUNT
) -> DataFrame:
    """Return each account's connected component over transfers above the threshold, with its size and volume."""
    edges = filter_transfers(transactions, amount_threshold).select(
        "id_conta", "id_conta_contraparte", "valor_transacao"
    )
    edges = checkpoint(edges.toDF("src", "dst", "amount"))
    members = graph.connected_components(edges).toDF("id_conta", "network_id")
    outflows = edges.groupBy(F.col("src").alias("id_conta")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("paid")
    )
    networks = (
        members.join(outflows, "id_conta", "left")
        .groupBy("network_id")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("n").alias("n_transfers"),
            F.sum("paid").alias("volume"),
        )
    )
    return lookup(members, networks, ["network_id"])


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score account risk with personalized PageRank over transfers, seeded from the payees of confirmed fraud."""
    edges = materialize(build_account_edges(transactions, reviews))
    endpoints = edges.selectExpr(
        "stack(2, src, false, dst, frauds > 0) AS (id_conta, is_seed)"
    )
    accounts = endpoints.groupBy("id_conta").agg(F.bool_or("is_seed").alias("is_seed"))
    seeds = edges.where("frauds > 0").select(F.col("dst").alias("node")).distinct()
    scores = graph.personalized_pagerank(edges, seeds, damping, iterations).toDF(
        "id_conta", "risk_score"
    )
    return accounts.join(scores, "id_conta", "left").fillna({"risk_score": 0.0})


def detect_fraud_rings(
    transactions: DataFrame,
    reviews: DataFrame,
    min_partners: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Return the member accounts of each suspected fraud ring, with the ring's metrics and rank.

    A ring has at least three accounts. It is either a directed core, where every member pays and is paid by at least
    ``min_partners`` others, accounting for ``min_share`` of its volume, or a set of cycles of any length, where every
    edge carries at least that share of both the payer's outflow and the payee's inflow. Shares are weighted by amount,
    so many small payments cannot mask a ring, and hubs such as popular merchants are excluded. Verdicts only affect
    the ranking.

    ``cohesion`` is the share of the members' outgoing volume that stays in the ring. ``ring_score`` is cohesion times
    the smoothed share of members that received a confirmed fraudulent transfer. Rank 1 has the highest score.
    """
    edges = materialize(build_account_edges(transactions, reviews))
    flows = edges.where("volume > 0").select("src", "dst", "volume")
    core_edges = graph.directed_core(
        graph.with_degrees(flows, "volume"), min_partners, min_share, "volume"
    )
    cycle_edges = graph.find_cycle_edges(_filter_main_flows(flows, min_share))
    members = graph.connected_components(
        core_edges.select("src", "dst").union(cycle_edges)
    ).toDF("id_conta", "ring_id")

    rings = checkpoint(
        _compute_ring_metrics(members, edges)
        .where("n_accounts >= 3")
        .withColumn("league", F.lit(0))
    )
    ranked = (
        prepare_ordered_rows(rings, ["league"], ["ring_score"], ties=True)
        .rank_from_top("ring_rank")
        .rows()
    )
    return lookup(members, ranked.drop("league"), ["ring_id"], "inner")


def _filter_main_flows(flows: DataFrame, min_share: float) -> DataFrame:
    """Keep flows that carry at least ``min_share`` of both the payer's outflow and the payee's inflow."""
    outflows = flows.groupBy("src").agg(F.sum("volume").alias("sent"))
    inflows = flows.groupBy("dst").agg(F.sum("volume").alias("received"))
    with_totals = lookup(lookup(flows, outflows, ["src"]), inflows, ["dst"])
    return with_totals.where(
        F.col("volume") >= F.greatest("sent", "received") * min_share
    )


def _compute_ring_metrics(members: DataFrame, edges: DataFrame) -> DataFrame:
    outgoing = lookup(edges, members.toDF("src", "ring_id"), ["src"], "inner")
    outgoing = lookup(outgoing, members.toDF("dst", "payee_ring"), ["dst"])
    is_internal = F.col("ring_id") == F.col("payee_ring")
    flows = outgoing.groupBy("ring_id").agg(
        F.sum(F.when(is_internal, F.col("weight"))).alias("n_transfers"),
        F.sum(F.when(is_internal, F.col("volume"))).alias("volume"),
        F.sum("volume").alias("paid_out"),
    )
    fraud_payees = (
        edges.where("frauds > 0")
        .groupBy(F.col("dst").alias("id_conta"))
        .agg(F.sum("frauds").alias("frauds"))
    )
    return (
        members.join(fraud_payees, "id_conta", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("n_accounts"), F.count("frauds").alias("n_fraud_payees")
        )
        .join(flows, "ring_id")
        .withColumn(
            "cohesion",
            F.expr("coalesce(try_divide(double(volume), double(paid_out)), 0)"),
        )
        .withColumn(
            "ring_score",
            F.expr("cohesion * (n_fraud_payees + 0.5d) / (n_accounts + 5)"),
        )
        .drop("paid_out")
    )

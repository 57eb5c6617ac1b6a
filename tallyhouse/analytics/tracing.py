"""Trace funds through time-ordered chains of transfers without a pairwise self-join."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.networks import (
    TRANSFER_COLUMNS,
    filter_transfers,
    with_fraud_flag,
)
from tallyhouse.functions.dates import HOUR, epoch_micros, period_number
from tallyhouse.operators import graph
from tallyhouse.operators.joins import broadcast_if_small, lookup, semi_join, anti_join
from tallyhouse.operators.ordered import max_fold, prepare_ordered_rows, min_fold
from tallyhouse.policy import HIGH_VALUE_THRESHOLD
from tallyhouse.session import checkpoint, materialize, run_with_metrics

EDGE_KEYS = ["src", "dst"]

# Materialize the union of visited transfers at this hop interval to keep the query plan small.
HOPS_PER_UNION = 8


def trace_funds(
    transactions: DataFrame, reviews: DataFrame, hours: int = 24
) -> DataFrame:
    """Return confirmed fraudulent transfers and all downstream transfers, with the minimum number of ``hops``.

    A transfer is the next hop of another if it leaves the payee's account strictly later but within ``hours``.
    The breadth-first search runs until the frontier is empty.
    """
    span_micros = hours * HOUR
    transfers = with_fraud_flag(filter_transfers(transactions), reviews).withColumn(
        "at", epoch_micros("data_transacao")
    )
    transfers = transfers.withColumn(
        "period", F.col("at") - F.pmod("at", F.lit(span_micros))
    )
    transfers, metrics = run_with_metrics(
        materialize, transfers, n=F.count_if("is_fraud")
    )
    visited = frontier = checkpoint(
        transfers.where("is_fraud").withColumn("hops", F.lit(0).cast("long"))
    )
    n_visited = metrics["n"]
    for hops in count(1):
        next_hop = _find_next_hop_transfers(
            transfers, frontier, metrics["n"], span_micros
        )
        next_hop = anti_join(
            next_hop, broadcast_if_small(visited, n_visited), ["id_transacao"]
        )
        frontier, metrics = run_with_metrics(
            checkpoint, next_hop.withColumn("hops", F.lit(hops)), n=F.count("*")
        )
        if not metrics["n"]:
            break
        visited = visited.union(frontier)
        n_visited = n_visited + metrics["n"]
        if hops % HOPS_PER_UNION == 0:
            visited = materialize(visited)
    return visited.select(*TRANSFER_COLUMNS, "hops")


def _find_next_hop_transfers(
    transfers: DataFrame, frontier: DataFrame, n_frontier: int, span_micros: int
) -> DataFrame:
    """Find transfers that leave an account within ``span_micros`` after a ``frontier`` transfer paid into it.

    Time is bucketed into periods of that length, so each transfer is checked against only two incoming transfers:
    the first in its own period, which must be earlier, and the last in the previous one, which must be recent enough.
    """
    bounds_expr = f"stack(2, period, at, NULL, period + {span_micros}, NULL, at) AS (period, within, before)"
    bounds = (
        frontier.selectExpr("id_conta_contraparte AS id_conta", bounds_expr)
        .groupBy("id_conta", "period")
        .agg(
            F.min("within").alias("first_within"), F.max("before").alias("last_before")
        )
    )
    candidates = lookup(
        transfers,
        broadcast_if_small(bounds, 2 * n_frontier),
        ["id_conta", "period"],
        "inner",
    )
    return candidates.where(
        f"first_within < at OR at - last_before <= {span_micros}"
    ).select(transfers.columns)


def find_round_trips(
    transactions: DataFrame,
    amount_threshold: int = HIGH_VALUE_THRESHOLD,
    hours: int = 168,
) -> DataFrame:
    """Find transfers above the threshold whose funds could return within ``hours``, directly or via one intermediary.

    Each return path from payee to payer is reduced to its departure and arrival times. A transfer then
    only needs the earliest arrival among the paths that depart after it, which is a running minimum.
    """
    transfers = materialize(
        filter_transfers(transactions, amount_threshold).withColumns(
            {
                "src": F.col("id_conta"),
                "dst": F.col("id_conta_contraparte"),
                "at": epoch_micros("data_transacao"),
            }
        )
    )
    edges = transfers.select(*EDGE_KEYS, "at", "data_transacao")
    direct_paths = edges.selectExpr(
        "dst AS src", "src AS dst", "at", "data_transacao AS back_in_two"
    )
    timeline = transfers.unionByName(direct_paths, allowMissingColumns=True)
    indirect_paths = _find_two_hop_return_paths(
        _assign_time_windows(edges, hours * HOUR + 1)
    )
    indirect_paths = indirect_paths.withColumns(
        {key: F.col(f"{key}.account") for key in EDGE_KEYS}
    )
    timeline = timeline.unionByName(
        checkpoint(indirect_paths), allowMissingColumns=True
    )
    ordered = prepare_ordered_rows(timeline, EDGE_KEYS, ["at"], ties=True)
    earliest_returns = ordered.after(
        two=min_fold("back_in_two"), three=min_fold("back_in_three")
    )

    deadline = F.col("data_transacao") + F.expr(f"INTERVAL {hours} HOURS")
    is_direct = F.col("two") <= deadline
    return (
        earliest_returns.rows()
        .where(is_direct | (F.col("three") <= deadline))
        .select(
            *TRANSFER_COLUMNS,
            F.when(is_direct, 2).otherwise(3).cast("long").alias("n_hops"),
            F.when(is_direct, F.col("two"))
            .otherwise(F.col("three"))
            .alias("returned_at"),
        )
    )


def _assign_time_windows(edges: DataFrame, span_micros: int) -> DataFrame:
    """Assign each edge to two sliding windows of two periods each, keying nodes by window and account.

    Any round trip shorter than ``span_micros`` fits in one window, and edges far apart in time cannot form a cycle.
    """
    period = period_number("data_transacao", span_micros)
    windowed = edges.withColumn("window", F.explode(F.array(period, period - 1)))
    return windowed.withColumns(
        {key: F.struct("window", F.col(key).alias("account")) for key in EDGE_KEYS}
    ).drop("window")


def _find_two_hop_return_paths(edges: DataFrame) -> DataFrame:
    """Find return paths B -> C -> A for each pair A -> B, with departure (``at``) and arrival (``back_in_three``).

    Only accounts on a cycle A -> B -> C -> A are considered. Of B -> C and C -> A, only the pair with fewer
    transfers is enumerated, and each of its transfers is as-of matched to the nearest eligible transfer of the
    other pair. Any other path would depart no later and arrive no earlier than one of these.
    """
    cycles = graph.find_three_cycles(
        graph.with_degrees(edges.groupBy(*EDGE_KEYS).agg(F.count("*").alias("n")))
    )
    is_forward = F.col("second.n") <= F.col("third.n")
    probe_edge = F.when(is_forward, F.col("second")).otherwise(F.col("third"))
    routes = cycles.select(
        probe_edge["src"].alias("src"),
        probe_edge["dst"].alias("dst"),
        F.when(is_forward, F.col("third")).otherwise(F.col("second")).alias("sought"),
        F.struct("first.src", "first.dst").alias("outbound"),
        is_forward.alias("forward"),
    )
    probes = edges.join(routes, EDGE_KEYS).selectExpr(
        "sought.src",
        "sought.dst",
        "at",
        "outbound",
        "forward",
        "data_transacao AS own_time",
    )
    probes = checkpoint(probes)
    candidates = semi_join(
        edges, probes.select(*EDGE_KEYS).distinct(), EDGE_KEYS
    ).withColumn("leg_at", F.col("at"))
    timeline = prepare_ordered_rows(
        probes.unionByName(candidates, allowMissingColumns=True),
        EDGE_KEYS,
        ["at"],
        ties=True,
    )
    matched = (
        timeline.before(last_leg=max_fold("leg_at"))
        .after(next_leg=min_fold("data_transacao"))
        .rows()
    )
    paths = matched.where("outbound IS NOT NULL").selectExpr(
        "outbound.*",
        "if(forward, at, last_leg) AS at",
        "if(forward, next_leg, own_time) AS back_in_three",
    )
    return paths.dropna()

import random
from collections import Counter
from itertools import pairwise, permutations, product

import pytest

from tallyhouse.analytics import networks
from tallyhouse.layers.silver import get_trusted_transactions
from tallyhouse.operators import graph
from tallyhouse.plans import fraud, sql
from tallyhouse.sources.feeds import SCHEMAS
from tests.support import (
    assert_same_rows,
    database,
    frame,
    make_transactions_df,
    make_transaction_row,
)


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (1, 2),
        (2, 1),
        (1, 2),
        (7, 7),
        (8, None),
    ]
    expected = [
        (1, 1),
        (2, 1),
        *((node, 100) for node in chain),
        *((node, 300) for node in range(300, 400)),
    ]
    assert_same_rows(
        graph.connected_components(frame(spark, "src int, dst int", edges)), expected
    )


def test_find_three_cycles_matches_brute_force(spark):
    rng = random.Random(0)
    edges = {
        (a, b)
        for a, b in permutations(range(15), 2)
        if 0 in (a, b) or rng.random() < 0.2
    }
    expected = [
        (a, b, c)
        for a, b, c in permutations(range(15), 3)
        if {(a, b), (b, c), (c, a)} <= edges
    ]
    cycles_df = graph.find_three_cycles(
        graph.with_degrees(frame(spark, "src int, dst int", edges))
    )
    assert_same_rows(
        cycles_df.selectExpr("first.src AS a", "second.src AS b", "third.src AS c"),
        expected,
    )


def test_directed_core_matches_sequential_peeling(spark):
    rng = random.Random(0)
    density = {True: 0.5, False: 0.02}
    edges = {
        (a, b)
        for a, b in permutations(range(80), 2)
        if 0 in (a, b) or rng.random() < density[max(a, b) < 14]
    }
    degree = Counter(node for edge in edges for node in edge)

    def is_below_threshold(node: int) -> bool:
        out_degree, in_degree = (
            sum(edge[endpoint] == node for edge in expected) for endpoint in (0, 1)
        )
        return (
            min(out_degree, in_degree) < 3
            or 4 * (out_degree + in_degree) < degree[node]
        )

    expected = edges
    while nodes_to_prune := [
        node
        for node in {node for edge in expected for node in edge}
        if is_below_threshold(node)
    ]:
        expected = {edge for edge in expected if nodes_to_prune[0] not in edge}
    core_df = graph.directed_core(
        graph.with_degrees(frame(spark, "src int, dst int", edges)), 3, 0.25
    )
    assert expected and not any(0 in edge for edge in expected)
    assert_same_rows(core_df.select("src", "dst"), expected)


def test_risk_propagation_matches_personalised_pagerank(spark, small_dir, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PART", 3)
    query = "SELECT id_conta, id_conta_contraparte, verdict FROM transfers LEFT JOIN verdicts USING (id_transacao)"
    transfers = database(small_dir).sql(sql.with_shared_definitions(query)).fetchall()
    accounts = {account for transfer in transfers for account in transfer[:2]}
    seeds = {payee for _, payee, is_fraud in transfers if is_fraud}
    out_degree = Counter(payer for payer, *_ in transfers)

    scores = seed_weights = {
        account: (account in seeds) / len(seeds) for account in accounts
    }
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degree[account]
        )
        contributions = {
            account: dangling_mass * weight for account, weight in seed_weights.items()
        }
        for payer, payee, _ in transfers:
            contributions[payee] += scores[payer] / out_degree[payer]
        scores = {
            account: 0.15 * seed_weights[account] + 0.85 * contributions[account]
            for account in accounts
        }
    expected = [(account, account in seeds, score) for account, score in scores.items()]
    assert_same_rows(fraud.account_risk_propagation(spark, small_dir), expected)


def test_find_cycle_edges_matches_transitive_closure(spark):
    rng = random.Random(3)
    edges = {
        (a, b)
        for a, b in permutations(range(40), 2)
        if a // 5 == b // 5 and rng.random() < 0.3
    }
    edges |= {(0, 7), (8, 12), (31, 22), (3, 38)}
    closure = edges
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in edges if b == c} - closure
    ):
        closure = closure | new_pairs
    expected = [(a, b) for a, b in edges if (b, a) in closure]
    assert 0 < len(expected) < len(edges)
    assert_same_rows(
        graph.find_cycle_edges(frame(spark, "src int, dst int", edges)), expected
    )


def create_transfers_df(spark, transfers):
    """Build a DataFrame of transfers from ``(payer, payee[, amount])`` entries. The amount defaults to 10.00."""
    rows = (
        make_transaction_row(
            seq,
            tipo_transacao="TRANSFERENCIA",
            id_conta=payer,
            id_conta_contraparte=payee,
        )
        | dict(zip(["valor_transacao"], amount))
        for seq, (payer, payee, *amount) in enumerate(transfers)
    )
    return get_trusted_transactions(make_transactions_df(spark, *rows))


def test_risk_scores_are_zero_without_confirmed_fraud(spark):
    scores_df = networks.propagate_risk(
        create_transfers_df(spark, ["ab"]), frame(spark, SCHEMAS["analises_fraude"], [])
    )
    assert_same_rows(scores_df, [("a", False, 0.0), ("b", False, 0.0)])


def test_fraud_rings_exclude_shared_merchant_and_are_ranked_by_fraud(spark):
    shoppers = [*"abcxyzKLMPQR", *(f"s{i}" for i in range(60))]
    merchant_edges = [
        pair
        for shopper in shoppers
        for pair in ((shopper, "merchant"), ("merchant", shopper))
    ]
    cycle_edges = ["xy", "yz", "zx", "ab", "bc", "ca"]
    bipartite_edges = [*product("KLM", "PQR"), *product("PQR", "KLM")]
    transactions_df = create_transfers_df(
        spark, [*cycle_edges, *bipartite_edges, "aa", ("s1", "s2"), *merchant_edges]
    )
    reviews_df = frame(
        spark,
        SCHEMAS["analises_fraude"],
        [{"id_analise": 1, "id_transacao": "T0", "fraude": True}],
    )
    rings_df = networks.detect_fraud_rings(transactions_df, reviews_df)
    expected_metrics = {"xyz": (1, 3, 0.5), "KLMPQR": (2, 18, 0.75), "abc": (3, 3, 0.5)}
    assert_same_rows(
        rings_df.select(
            "id_conta", "ring_id", "n_accounts", "ring_rank", "n_transfers", "cohesion"
        ),
        [
            (account, ring[0], len(ring), *expected_metrics[ring])
            for ring in expected_metrics
            for account in ring
        ],
    )


def test_detects_cycles_of_any_length_despite_many_small_external_payments(spark):
    cycles = ["abc", "defg", "hijkl", "mnopqr"]
    cycle_edges = [
        (payer, payee, 900_000.0)
        for cycle in cycles
        for payer, payee in pairwise(cycle + cycle[0])
    ]
    external_edges = [
        (cycle[0], f"shop{i}", 1.0) for cycle in cycles for i in range(30)
    ]
    non_ring_edges = [
        "st",
        "ts",
        "uv",
        "vw",
        "wx",
        *((shop, payer, amount) for payer, shop, amount in external_edges[:30]),
    ]
    transactions_df = create_transfers_df(
        spark, [*cycle_edges, *external_edges, *non_ring_edges]
    )
    rings_df = networks.detect_fraud_rings(
        transactions_df, frame(spark, SCHEMAS["analises_fraude"], [])
    )
    assert_same_rows(
        rings_df.select("id_conta", "ring_id"),
        [(account, cycle[0]) for cycle in cycles for account in cycle],
    )


@pytest.mark.parametrize(
    "job", [fraud.account_risk_propagation, fraud.fraud_ring_communities]
)
def test_graph_jobs_return_no_rows_without_transfers(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()

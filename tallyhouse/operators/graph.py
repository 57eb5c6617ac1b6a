"""Graph algorithms implemented as joins and aggregations over an edge list with ``src`` and ``dst`` columns.

No step collects a node's neighbours in one task, so even a hub with a third of all edges is not a bottleneck.
Each iteration is written to shared storage and survives executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup, semi_join
from tallyhouse.session import (
    checkpoint,
    materialize,
    run_with_metrics,
    get_shuffle_partitions,
)

# A node's outgoing edges are salted into enough buckets to keep each one below this size.
EDGES_PER_PART = 10_000

# Adaptive query execution does not coalesce cached partitions, so small graphs start with few partitions.
MIN_EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Self-loops are ignored.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Long chains shrink geometrically,
    and the number of edges never grows.
    """
    links = edges.where(F.col("src") != F.col("dst"))
    links = links.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    links, metrics = run_with_metrics(materialize, links.distinct(), n=F.count("*"))
    while True:
        contracted = _small_star(_large_star(links, metrics["n"]), metrics["n"])
        links, metrics = run_with_metrics(
            materialize, contracted, n=F.count("*"), moved=F.bool_or("moved")
        )
        if not metrics["moved"]:
            break
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Replace the ``low`` endpoint of each link with that node's smallest lower neighbour, if it has one."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(links, broadcast_if_small(min_neighbours, n_links), ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Link each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_relink = F.col("low") != F.col("lowest")
    return (
        lookup(links, broadcast_if_small(min_neighbours, n_links), ["high"])
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def with_degrees(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Add ``src_degree`` and ``dst_degree`` (weighted in-degree plus out-degree) and materialize the edges."""
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{weight} AS weight"
    )
    degrees = endpoints.groupBy("node").agg(F.sum("weight"))
    edges = lookup(edges, degrees.toDF("src", "src_degree"), ["src"])
    return materialize(lookup(edges, degrees.toDF("dst", "dst_degree"), ["dst"]))


def directed_core(
    edges: DataFrame, min_degree: int, min_share: float, weight: str = "1"
) -> DataFrame:
    """Return the edges of the largest subgraph whose nodes all have in- and out-degree of at least ``min_degree``.

    These edges must also make up at least ``min_share`` of each node's total degree, which excludes hubs. ``edges``
    must be distinct and come from ``with_degrees``. Nodes below either threshold are pruned iteratively, as in
    Giatsidis et al., "D-cores: Measuring Collaboration of Directed Graphs Based on Degeneracy" (2011).
    """
    prev_n_edges, n_edges = None, edges.count()
    while n_edges not in (0, prev_n_edges):
        core_nodes = (
            edges.selectExpr(
                "stack(2, src, src_degree, true, dst, dst_degree, false) AS (node, degree, leaves)",
                "*",
            )
            .groupBy("node", "degree")
            .agg(
                F.count_if("leaves").alias("n_out"),
                F.count("*").alias("n"),
                F.expr(f"sum({weight}) AS inside"),
            )
            .where(
                f"least(n_out, n - n_out) >= {min_degree} AND inside >= degree * {min_share}"
            )
        )
        core_nodes = broadcast_if_small(
            core_nodes.select("node"), n_edges // min_degree
        )
        core_edges = semi_join(
            semi_join(edges, core_nodes.toDF("src"), ["src"]),
            core_nodes.toDF("dst"),
            ["dst"],
        )
        edges, metrics = run_with_metrics(materialize, core_edges, n=F.count("*"))
        prev_n_edges, n_edges = n_edges, metrics["n"]
    return edges


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that lie on a directed cycle of any length. ``edges`` must be distinct, with no self-loops.

    Nodes on the same cycle share a label: their smallest upstream and downstream nodes. If those two are equal, the
    nodes form a strongly connected component. Other nodes that share a label are searched again after pruning dead ends.
    """
    cycle_edges = edges.select("src", "dst").limit(0)
    while not (
        edges := directed_core(with_degrees(edges.select("src", "dst")), 1, 0)
    ).isEmpty():
        labels = _find_min_reachable_nodes(edges)
        labelled_edges = lookup(
            lookup(edges, labels.toDF("src", "label"), ["src"]),
            labels.toDF("dst", "other"),
            ["dst"],
        )
        same_label_edges = materialize(labelled_edges.where("label = other"))
        cycle_edges = cycle_edges.union(
            same_label_edges.where("label.upstream = label.downstream").select(
                "src", "dst"
            )
        )
        edges = same_label_edges.where("label.upstream <> label.downstream")
    return cycle_edges


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Label each node with a struct of its smallest ``upstream`` and ``downstream`` nodes, including itself."""
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, next)"
    )
    labels = arcs.selectExpr(
        "forward", "node", "node AS label", "true AS moved"
    ).distinct()
    while True:
        labels, metrics = run_with_metrics(
            materialize, labels, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            break
        messages = lookup(
            arcs,
            broadcast_if_small(labels.where("moved"), metrics["moved"]),
            ["forward", "node"],
            "inner",
        )
        current_labels = labels.selectExpr("forward", "node", "label", "label AS held")
        labels = (
            current_labels.union(
                messages.selectExpr("forward", "next", "label", "NULL")
            )
            .groupBy("forward", "node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("held")).alias("moved"),
            )
        )
    label_sql = "struct(min(label) FILTER (WHERE forward) AS upstream, min(label) FILTER (WHERE NOT forward) AS downstream)"
    return labels.groupBy("node").agg(F.expr(label_sql))


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return every directed three-node cycle, once per starting edge.

    ``edges`` must be distinct, have no self-loops and come from ``with_degrees``. The columns ``first``, ``second``
    and ``third`` hold the cycle's edges as structs. The search starts only from a cycle's lowest-degree node and
    follows edges to higher-degree nodes. Each node has O(sqrt(edge count)) such edges, and hubs have almost
    none.
    """
    edge = F.struct(*edges.columns)
    is_ascending = F.expr(
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    )
    out_edges = (
        edges.where(is_ascending).select("src", "dst", edge).toDF("a", "b", "ab")
    )
    in_edges = (
        edges.where(~is_ascending).select("src", "dst", edge).toDF("c", "a", "ca")
    )
    closing_edges = edges.select("src", "dst", edge).toDF("b", "c", "bc")
    cycles = lookup(out_edges.join(in_edges, "a"), closing_edges, ["b", "c"], "inner")
    rotations = [
        F.struct(
            F.col(first).alias("first"),
            F.col(second).alias("second"),
            F.col(third).alias("third"),
        )
        for first, second, third in (
            ("ab", "bc", "ca"),
            ("bc", "ca", "ab"),
            ("ca", "ab", "bc"),
        )
    ]
    return cycles.select(F.inline(F.array(*rotations)))


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` reached from the distinct ``seeds``. Scores sum to 1.

    Each node distributes a ``damping`` fraction of its score over its outgoing edges in proportion to ``weight``.
    The remainder, including the score of dangling nodes, is split evenly among the seeds. The edges are
    partitioned once and cached, so each iteration shuffles only scores.
    """
    n_partitions = min(
        edges.count() // MIN_EDGES_PER_TASK + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    outflow = edges.groupBy("src").agg(
        F.sum("weight").alias("outflow"),
        F.ceil(F.count("*") / EDGES_PER_PART).cast("int").alias("parts"),
    )
    transitions = lookup(edges, outflow, ["src"]).select(
        "src",
        F.pmod(F.hash("dst"), "parts").alias("part"),
        F.col("dst").alias("node"),
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    salt_counts = outflow.select(F.col("src").alias("node"), "parts")
    seeds, seed_metrics = run_with_metrics(
        checkpoint, seeds.join(salt_counts, "node", "left"), seeds=F.count("*")
    )
    if not seed_metrics["seeds"]:
        return seeds.select("node", F.lit(0.0).alias("score"))

    transitions = (
        materialize(lookup(transitions, salt_counts, ["node"]))
        .repartition(n_partitions, "src", "part")
        .persist()
    )
    salted_cols = [
        F.col("node").alias("src"),
        F.expr("explode(sequence(0, parts - 1)) AS part"),
        "score",
    ]
    incoming_score = F.expr("sum(score * share) AS score")
    total_score = F.sum("score")
    scores = seeds.withColumn("score", F.lit(1 / seed_metrics["seeds"]))
    try:
        for _ in range(iterations):
            contribs = transitions.join(
                scores.select(salted_cols).hint("shuffle_hash"), ["src", "part"]
            )
            contribs, metrics = run_with_metrics(
                checkpoint,
                contribs.groupBy("node", "parts").agg(incoming_score),
                passed=total_score,
            )
            restart_score = (1 - (metrics["passed"] or 0.0)) / seed_metrics["seeds"]
            scores = contribs.union(seeds.withColumn("score", F.lit(restart_score)))
    finally:
        transitions.unpersist()
    return scores.groupBy("node").agg(F.sum("score").alias("score"))

"""Exact maximum inner product search by branch and bound over one ball tree per shard.

``dot(query, centre) + norm(query) * radius`` is an upper bound on the score of any point in a ball (Ram and Gray,
"Maximum inner-product search using cone trees", 2012). Nodes are visited best-first by that bound and pruned once it
falls below a query's kth best score. To share this threshold between shards, they are searched in waves of increasing
size, and each wave starts from the kth best scores across all previous waves.

Each task holds one shard and one block of queries, so neither side is broadcast or needs to be small.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import to_list_array, concat_ranges, find_runs
from tallyhouse.llm.frames import stored
from tallyhouse.session import run_with_metrics

# Each wave multiplies the total number of shards searched by this factor.
WAVE_GROWTH = 8

# Relative tolerance added to the bounds so that rounding errors never prune a tied point.
BOUND_TOLERANCE = 1e-9

QUERY_KEYS = ("query_id", "version")


class SearchLayout(NamedTuple):
    """Rows per shard, per query block and per leaf. These settings do not affect the results."""

    shard_rows: int = 16_384
    block_rows: int = 4_096
    leaf_rows: int = 128


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to ``k`` vectors per query by highest inner product, as ``query_id``, ``rank``, id and ``score``.

    Ids are integers, and ties are broken by the smaller id. ``exclude_own`` skips vectors with the same id as the
    query. If both inputs hold integers, scores are longs and are exact within that range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate vectors are ranked separately, while queries are deduplicated. Other columns are ignored, and no rows
    are returned if either input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    points_df = _filter_valid_vectors(vectors, id_column, vector_column, numeric_type)
    unique_queries_df = _filter_valid_vectors(
        queries, id_column, vector_column, numeric_type
    ).distinct()
    unique_queries_df = unique_queries_df.selectExpr(
        "id AS query_id", "xxhash64(vector) AS version", "vector"
    )
    unique_queries_df, metrics = run_with_metrics(
        stored, unique_queries_df, queries=F.count("*")
    )
    n_shards = points_df.count() // layout.shard_rows + 1
    n_blocks = metrics["queries"] // layout.block_rows + 1

    shards = points_df.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards))
    ).groupBy("shard")
    node_schema = "shard long, node long, centre array<double>, radius double"
    node_schema += f", ids array<long>, points array<array<{numeric_type}>>"
    trees_df = stored(
        shards.applyInArrow(
            lambda shard: _build_tree(shard, layout.leaf_rows), node_schema
        )
    )

    hit_schema = f"query_id long, version long, id long, score {numeric_type}"
    rank = F.row_number().over(
        Window.partitionBy(*QUERY_KEYS).orderBy(F.desc("score"), "id")
    )
    top_k_df = None
    thresholds_df = unique_queries_df.withColumn(
        "floor", F.lit(None).cast(numeric_type)
    )
    n_searched = 0
    while n_searched < n_shards:
        wave = range(n_searched, min(max(1, n_searched * WAVE_GROWTH), n_shards))
        blocks_df = thresholds_df.withColumn(
            "block", F.pmod(F.xxhash64(*QUERY_KEYS), F.lit(n_blocks))
        )
        blocks_df = _replicate_rows(blocks_df, "shard", wave)
        wave_trees_df = _replicate_rows(
            trees_df.where(F.col("shard").between(wave[0], wave[-1])),
            "block",
            range(n_blocks),
        )
        cogrouped = blocks_df.groupBy("shard", "block").cogroup(
            wave_trees_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(
            lambda block, tree: _search_shard(block, tree, k, exclude_own), hit_schema
        )
        hits_df = hits_df if top_k_df is None else hits_df.union(top_k_df.drop("rank"))
        top_k_df = stored(hits_df.withColumn("rank", rank).where(F.col("rank") <= k))
        n_searched = wave.stop
        thresholds_df = unique_queries_df.join(
            top_k_df.where(F.col("rank") == k).selectExpr(
                *QUERY_KEYS, "score AS floor"
            ),
            list(QUERY_KEYS),
            "left",
        )
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    rows = rows.select(
        column(id_column).cast("long"),
        column(vector_column).cast(f"array<{numeric_type}>"),
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return rows.toDF("id", "vector").where(F.isnotnull("id") & is_finite)


def _replicate_rows(rows: DataFrame, column_name: str, values: range) -> DataFrame:
    return rows.withColumn(
        column_name, F.expr(f"explode(sequence({values[0]}L, {values[-1]}L))")
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    """Build a ball tree with one row per node.

    Node ``n`` is split in half into ``2n`` and ``2n + 1`` along the axis between two distant points.
    """
    points = _to_padded_matrix(shard["vector"]).astype(np.float64)
    nodes, stack = [], [(1, np.arange(len(points)))]
    while stack:
        node, members = stack.pop()
        node_points = points[members]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        is_leaf = len(members) <= leaf_rows
        nodes.append(
            (node, centre, distances.max(), members if is_leaf else members[:0])
        )
        if not is_leaf:
            pivot = node_points[distances.argmax()]
            axis = (
                node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                - pivot
            )
            stack += zip(
                (2 * node, 2 * node + 1),
                np.array_split(members[np.argsort(node_points @ axis)], 2),
            )

    node_ids, centres, radii, members = zip(*nodes)
    leaf_records = shard.take(np.concatenate(members))
    sizes = np.array([len(leaf) for leaf in members])
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(nodes)),
            "node": node_ids,
            "centre": pa.array(centres, pa.list_(pa.float64())),
            "radius": radii,
            "ids": to_list_array(leaf_records["id"].combine_chunks(), sizes),
            "points": to_list_array(leaf_records["vector"].combine_chunks(), sizes),
        }
    )


class _TopKBuffer:
    """The running top ``k`` hits for each query in a block. ``floors`` holds the score thresholds for new hits."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self._k = thresholds.copy(), k
        self._ids = np.zeros((len(thresholds), k), np.int64)
        self._scores = np.zeros((len(thresholds), k), thresholds.dtype)
        self._filled = np.zeros((len(thresholds), k), bool)

    def hits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ranks = np.nonzero(self._filled[queries])
        return (
            queries[rows],
            self._ids[queries[rows], ranks],
            self._scores[queries[rows], ranks],
        )

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        queries, ids, scores = map(
            np.concatenate, zip((queries, ids, scores), self.hits(np.unique(queries)))
        )
        order = np.lexsort((ids, -scores, queries))
        starts, counts = find_runs(queries[order])
        counts = np.minimum(counts, self._k)
        top_indices = order[concat_ranges(starts, counts)]
        ranks = concat_ranges(np.zeros_like(starts), counts)
        slots = (queries[top_indices], ranks)
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[top_indices],
            scores[top_indices],
            True,
        )
        kth_indices = top_indices[ranks == self._k - 1]
        self.floors[queries[kth_indices]] = scores[kth_indices]


def _search_shard(
    block: pa.Table, tree: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return one shard's top ``k`` candidates for each query in a block."""
    score_type = block["floor"].type
    min_score = np.iinfo(np.int64).min if pa.types.is_integer(score_type) else -np.inf
    top_k_buffer = _TopKBuffer(block["floor"].fill_null(min_score).to_numpy(), k)
    if len(block) and len(tree):
        _branch_and_bound(block, tree, top_k_buffer, exclude_own)
    queries, ids, scores = top_k_buffer.hits(np.arange(len(block)))
    return (
        block.select(QUERY_KEYS)
        .take(queries)
        .append_column("id", [ids])
        .append_column("score", [scores])
    )


def _branch_and_bound(
    block: pa.Table, tree: pa.Table, top_k_buffer: _TopKBuffer, exclude_own: bool
) -> None:
    """Traverse the tree for all queries at once. At each node, prune queries whose bound is below their threshold."""
    centres = _to_padded_matrix(tree["centre"])
    radii = tree["radius"].to_numpy()
    padded_radii = radii + BOUND_TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
    vectors = _to_padded_matrix(block["vector"], centres.shape[1])[
        :, : centres.shape[1]
    ]
    query_ids = block["query_id"].to_numpy()
    float_vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(float_vectors, axis=1)
    node_to_row = {node: row for row, node in enumerate(tree["node"].to_pylist())}
    frontier = []

    def enqueue(node: int, queries: np.ndarray) -> None:
        bounds = (
            float_vectors[queries] @ centres[node_to_row[node]]
            + norms[queries] * padded_radii[node_to_row[node]]
        )
        heapq.heappush(frontier, (-bounds.max(), node, queries, bounds))

    enqueue(1, np.arange(len(block)))
    while frontier:
        _, node, queries, bounds = heapq.heappop(frontier)
        queries = queries[~(bounds < top_k_buffer.floors[queries])]
        if not len(queries):
            continue
        if 2 * node in node_to_row:
            enqueue(2 * node, queries)
            enqueue(2 * node + 1, queries)
            continue
        ids = tree["ids"][node_to_row[node]].values.to_numpy()
        scores = _inner_products(
            vectors[queries],
            _to_padded_matrix(
                tree["points"][node_to_row[node]].values, centres.shape[1]
            ),
        )
        meets_threshold = scores >= top_k_buffer.floors[queries, None]
        rows, columns = np.nonzero(
            meets_threshold & (query_ids[queries, None] != ids)
            if exclude_own
            else meets_threshold
        )
        top_k_buffer.offer(queries[rows], ids[columns], scores[rows, columns])


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products deterministically. Integers use a floating-point fast path when it is exact."""
    magnitude_bound = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(points).max(initial=0))
        * queries.shape[1]
    )
    if queries.dtype.kind == "i" and magnitude_bound < 2**53:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(
            np.int64
        )
    return np.einsum("qd,pd->qp", queries, points)

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, search, sql
from tests.llm.corpus import database
from tests.support import assert_matches_sql, assert_same_rows, frame, to_sorted_tuples

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, vectors, k, exclude_own=False):
    for query_id, query in queries:
        candidates = [
            row for row in vectors if not (exclude_own and row[0] == query_id)
        ]
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranking[:k], 1)
        )


def test_sharded_search_matches_brute_force_with_ties_and_skew(spark):
    rng = random.Random(1)
    vectors = [
        (n, [3, 3, 3, 3] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(4)])
        for n in range(-50, 550)
    ]
    queries = [*vectors[::20], (1000, [0, 0, 0, 0])]
    layout = search.SearchLayout(shard_rows=50, block_rows=10, leaf_rows=4)
    result = search.top_k(
        frame(spark, INTEGERS, queries),
        frame(spark, INTEGERS, vectors),
        5,
        True,
        layout=layout,
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute_force_top_k(queries, vectors, 5, exclude_own=True)
    )


def test_skips_invalid_rows_and_keeps_duplicate_empty_and_ragged_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = frame(spark, DOUBLES, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS id", "0 AS score", "0 AS query_id"
    )
    assert_same_rows(
        search.top_k(df, df, 9),
        brute_force_top_k(valid_rows[:2] + valid_rows[3:], valid_rows, 9),
    )


def test_preserves_large_integer_precision(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    df = frame(spark, INTEGERS, vectors)
    assert to_sorted_tuples(search.top_k(df, df, 2)) == to_sorted_tuples(
        brute_force_top_k(vectors, vectors, 2)
    )


def test_empty_input_returns_no_rows_and_zero_k_raises(spark):
    df = frame(spark, INTEGERS, [(1, [1])])
    empty_df = frame(spark, INTEGERS, [])
    assert (
        search.top_k(df, empty_df, 3).isEmpty()
        and search.top_k(empty_df, df, 3).isEmpty()
    )
    with pytest.raises(ValueError):
        search.top_k(df, df, 0)


def test_bounds_prune_most_leaves_and_high_score_threshold_prunes_all(monkeypatch):
    points = np.random.default_rng(1).integers(-1000, 1000, (4096, 3))
    tree = search._build_tree(
        pa.table({"shard": [0] * 4096, "id": range(4096), "vector": points.tolist()}),
        16,
    )
    leaf_scans = []
    original_inner_products = search._inner_products
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda *args: leaf_scans.append(1) or original_inner_products(*args),
    )

    def run_query(min_score):
        block = {
            "query_id": [-1],
            "version": [0],
            "vector": [[5, 1, -2]],
            "floor": pa.array([min_score], pa.int64()),
        }
        return search._search_shard(pa.table(block), tree, 3, False)[
            "score"
        ].to_pylist()

    assert run_query(10**6) == [] and not leaf_scans
    assert run_query(None) == sorted(points @ [5, 1, -2], reverse=True)[:3]
    assert len(leaf_scans) < 4096 / 16 / 10


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, medium_dir),
        database(medium_dir),
        sql.load_job_sql("nearest_vectors"),
    )

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import arrays, jaccard, jobs, sql
from tallyhouse.llm.buckets import SizingConfig
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    database,
    apply_random_edits,
    reference_jaccard_clusters,
    measure_peak_mb,
    generate_text,
)
from tests.support import assert_matches_sql, frame, to_sorted_tuples

TINY_BUCKETS = SizingConfig(
    max_bucket_bytes=10_000, min_bucket_bytes=1, min_heavy_records=4, fan_out=4
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sparse_product_counts_shared_columns():
    rng = random.Random(1)
    rows = [
        [*rng.sample(range(9), 6), *rng.sample(range(9, 400), 20)] for _ in range(70)
    ]
    left, right = [*rows[:40], []], [[], *rows[40:]]
    product = jaccard.count_overlaps(
        pa.chunked_array([left]), pa.chunked_array([right])
    )
    assert product.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


def test_matches_brute_force_on_tiled_groups_chains_and_frequent_passages(spark):
    rng = random.Random(2)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 12)
    texts = [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 3))}" for _ in range(600)]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 60, 5)]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    config = jaccard.SimilarityConfig(tile_rows=25, sizing=TINY_BUCKETS)
    documents = frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    expected = reference_jaccard_clusters(rows)
    assert to_sorted_tuples(
        jaccard.cluster_near_duplicates(documents, config)
    ) == to_sorted_tuples(expected)
    deduplicated = jaccard.drop_near_duplicates(
        documents, jaccard.SimilarityConfig(tile_rows=4)
    )
    assert to_sorted_tuples(deduplicated.select("doc_id")) == sorted(
        {(component,) for _, _, component, _ in expected}
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of rows shuffled to tiles by each matrix multiplication."""
    original_multiply = jaccard._multiply
    row_counts = []

    def multiply_spy(matrix, threshold, members):
        row_counts.append(members.groupBy().sum("meets").first()[0])
        return original_multiply(matrix, threshold, members)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return row_counts


def test_deduplicating_large_cluster_has_linear_shuffle_size(spark, shipped):
    original = generate_text(random.Random(3), 200)
    documents = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, f"{original} {doc_id}") for doc_id in range(2000)],
    )
    assert to_sorted_tuples(
        jaccard.drop_near_duplicates(
            documents, jaccard.SimilarityConfig(tile_rows=20)
        ).select("doc_id")
    ) == [(0,)]
    assert sum(shipped) < 4 * 2000


def test_counting_near_duplicate_links_has_linear_shuffle_size(spark, shipped):
    rng = random.Random(4)
    original = generate_text(rng, 400)
    documents = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(2000)],
    )
    clusters = jaccard.cluster_near_duplicates(
        documents, jaccard.SimilarityConfig(tile_rows=20)
    )
    assert to_sorted_tuples(clusters.groupBy("component_id", "n_links").count()) == [
        (0, 1999, 2000)
    ]
    assert sum(shipped) < 4 * 2000


def test_counts_each_link_once_within_outside_and_between_cliques(spark):
    rng = random.Random(5)
    originals = [make_numbered_words(start, start + 200) for start in (0, 8, 19, 30)]
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4))
        for original in originals
        for _ in range(40)
    ]
    # Two texts trimmed at opposite ends are exactly at the threshold with 20 words removed from each, and below it with 21.
    texts += [
        make_numbered_words(500 + head, 704 - tail)
        for head in (0, 1, 2, 20, 21)
        for tail in (0, 1, 2, 20, 21)
    ]
    rows = list(enumerate(texts + texts[::7]))
    clusters = jaccard.cluster_near_duplicates(
        frame(spark, DOCUMENTS_SCHEMA, rows), jaccard.SimilarityConfig(tile_rows=12)
    )
    assert to_sorted_tuples(clusters) == to_sorted_tuples(
        reference_jaccard_clusters(rows)
    )


def test_handles_edge_case_rows_threshold_boundary_and_long_texts(spark):
    long_text = make_numbered_words(1000, 61_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "Two words"),
        (5, "two\nWORDS "),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [
        (8, "two\xa0words"),
        (None, "two words"),
        (9, "again"),
        (9, "again"),
        (9, "another"),
    ]
    rows += [
        (10, make_numbered_words(0, 14)),
        (11, make_numbered_words(0, 12)),
        (12, make_numbered_words(20, 33)),
        (13, make_numbered_words(20, 31)),
    ]
    rows += [(14, long_text), (15, long_text + " tail")]
    documents = frame(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "0 AS key", "0 AS size", "0 AS component_id"
    )
    result = to_sorted_tuples(jaccard.cluster_near_duplicates(documents))
    assert result == to_sorted_tuples(reference_jaccard_clusters(rows))
    assert {(11, 8, 10, 1), (13, 7, 13, 0), (5, 1, 4, 1), (7, 1, 7, 0)} <= set(result)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c d"),
        (1, "a b c e"),
        (1, "a b c e"),
        (2, "x y"),
        (4, None),
        (5, None),
        (None, "x y"),
    ]
    documents = frame(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "7 AS key")
    deduplicated = jaccard.drop_near_duplicates(
        documents, jaccard.SimilarityConfig(n=2, threshold=0.5)
    )
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        (*row, 7) for row in rows[2:]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(frame(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    result = jobs.similar_documents(spark, small_dir)
    assert_matches_sql(
        result, database(small_dir), sql.load_job_sql("similar_documents")
    )


def test_multi_pass_clustering_matches_brute_force(spark):
    rng = random.Random(7)
    original = generate_text(rng, 90)
    rows = [
        (doc_id, apply_random_edits(rng, original, doc_id % 4)) for doc_id in range(20)
    ]
    config = jaccard.SimilarityConfig(
        sizing=TINY_BUCKETS._replace(buckets_per_pass=2, fan_out=2)
    )
    clusters = jaccard.cluster_near_duplicates(
        frame(spark, DOCUMENTS_SCHEMA, rows), config
    )
    assert to_sorted_tuples(clusters) == to_sorted_tuples(
        reference_jaccard_clusters(rows)
    )


def test_counts_and_prunes_large_bucket_in_bounded_memory():
    entries = np.arange(2_000_000)
    no_heavy_keys = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    rows = arrays.mix64(entries // 100).view(np.int64)
    ngrams = arrays.mix64(entries % 500_000)
    bucket = pa.record_batch(
        {"row": rows, "size": np.full(len(entries), 100, np.int32), "ngram": ngrams}
    )
    assert (
        measure_peak_mb(
            lambda: list(jaccard._scatter_shared_by_row(no_heavy_keys, bucket))
        )
        < 60
    )

    shared = pa.concat_batches(
        [batch for _, batch in jaccard._scatter_shared_by_row(no_heavy_keys, bucket)]
    )
    assert len(shared) == len(entries) and shared["frequency"].unique().to_pylist() == [
        4
    ]
    assert (
        measure_peak_mb(lambda: list(jaccard._prune_rows(Fraction(4, 5), shared))) < 30
    )
    pruned = pa.concat_batches(list(jaccard._prune_rows(Fraction(4, 5), shared)))
    assert pruned["prefix"].value_lengths().to_pylist() == [21] * 20_000


def test_multiplies_full_tile_of_sparse_columns_in_bounded_memory():
    groups = np.arange(512) // 8
    tile = pa.chunked_array([list(groups[:, None] * 1000 + np.arange(1000))])
    assert measure_peak_mb(lambda: jaccard.count_overlaps(tile, tile)) < 70
    assert (
        jaccard.count_overlaps(tile, tile) == 1000 * (groups[:, None] == groups)
    ).all()

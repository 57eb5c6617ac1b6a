import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, suffixes
from tallyhouse.llm.buckets import KeyShard, SizingConfig
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    measure_peak_mb,
    generate_text,
    read_table_rows,
    reference_substring_dedup,
)
from tests.support import frame, records, to_sorted_tuples

# Force a multi-stage shuffle and treat keys with only a few records as heavy hitters.
TINY_BUCKETS = SizingConfig(
    max_bucket_bytes=4_000, min_bucket_bytes=1, min_heavy_records=4, fan_out=3
)


def run_substring_dedup(spark, rows, length, **options):
    deduplicated = suffixes.remove_duplicate_substrings(
        frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3), length, **options
    )
    return to_sorted_tuples(deduplicated.select("doc_id", "removed", "kept_bytes"))


def test_radix_sort_returns_only_shared_suffixes_in_order():
    data = np.random.default_rng(1).choice(np.array([0, 97, 255], np.uint8), 30_000)
    starts = np.arange(len(data) - 11)
    windows = [data[start : start + 12].tobytes() for start in starts]
    ids = starts // 1000
    doc_ids_by_window = {}
    for window, doc_id in zip(windows, ids):
        doc_ids_by_window.setdefault(window, set()).add(doc_id)
    indices, first_ids = suffixes.sort_suffixes(
        suffixes.SortKeyReader(data), starts, ids, 12
    )
    assert [windows[i] for i in indices] == sorted(
        window for window in windows if len(doc_ids_by_window[window]) > 1
    )
    assert (
        first_ids.tolist()
        == [min(doc_ids_by_window[windows[i]]) for i in indices]
        != []
    )


@pytest.mark.parametrize("length", [1, 7, 50])
def test_matches_brute_force_on_frequent_passages_duplicates_and_periodic_texts(
    spark, length
):
    rng = random.Random(length)
    passage = generate_text(rng, 30)
    original = generate_text(rng, 80)
    texts = [
        generate_text(rng, rng.randint(0, 20))
        + passage
        + generate_text(rng, rng.randint(0, 20))
        for _ in range(80)
    ]
    texts += [apply_random_edits(rng, original, edits % 4) for edits in range(12)] + [
        "a" * 200,
        "a" * 60,
        "ab" * 90,
        "ba" * 26,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert run_substring_dedup(
        spark, rows, length, sizing=TINY_BUCKETS
    ) == to_sorted_tuples(reference_substring_dedup(rows, length))


def test_handles_edge_case_rows_and_text_exceeding_chunk_size(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 230_000)
    shared = generate_text(rng, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, shared[:30]),
        (4, shared[30:60]),
        (5, shared),
        (5, shared),
        (None, shared),
    ]
    rows += [
        (6, shared[:49]),
        (7, shared[:50]),
        (7, "other " + shared),
        (8, long_text),
        (9, long_text[1_040_000:1_060_000]),
    ]
    assert run_substring_dedup(spark, rows, 50) == to_sorted_tuples(
        reference_substring_dedup(rows, 50)
    )


def test_handles_split_multibyte_character_and_column_name_collisions(spark):
    documents = frame(spark, DOCUMENTS_SCHEMA, [(1, "abcdé"), (2, "xabcdèy")])
    documents = documents.selectExpr("*", "7 AS id", "8 AS spans", "9 AS REMOVED")
    result = records(
        suffixes.remove_duplicate_substrings(documents, 5)
        .where("doc_id = 2")
        .drop("text")
    )
    expected_fields = {
        "removed": [{"start": 1, "end": 6}],
        "kept_bytes": b"x\xa8y",
        "kept_text": "xy",
    }
    assert result == [{"doc_id": 2, "id": 7, "spans": 8, **expected_fields}]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 50) == []


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_substring_dedup(rows, 50)
        )
    ]
    assert to_sorted_tuples(
        jobs.find_repeated_passages(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_multi_pass_dedup_matches_brute_force(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 30)
    rows = [
        (
            doc_id,
            generate_text(rng, doc_id % 9) + passage + generate_text(rng, doc_id % 7),
        )
        for doc_id in range(40)
    ]
    sizing = TINY_BUCKETS._replace(buckets_per_pass=2, fan_out=2, min_heavy_records=100)
    assert run_substring_dedup(spark, rows, 50, sizing=sizing) == to_sorted_tuples(
        reference_substring_dedup(rows, 50)
    )


def collect_shuffle_records(texts, heavy=False):
    """Return one task's shuffle records for `texts`. All anchors are heavy hitters if `heavy` is set, otherwise none."""
    ids = np.arange(len(texts))
    batch = pa.record_batch(
        {
            "id": ids,
            "version": ids.astype(np.int32),
            "text": pa.array(texts, pa.binary()),
        }
    )
    heavy_keys = (
        np.unique(np.concatenate(list(suffixes._anchor_keys(50, batch))))
        if heavy
        else np.zeros(0, np.uint64)
    )
    return pa.concat_batches(
        [
            segments
            for _, segments in suffixes._emit_keyed_segments(
                50, heavy_keys, KeyShard(0, 1), batch
            )
        ]
    )


def test_periodic_text_with_heavy_anchors_has_bounded_memory_and_shuffle_size():
    texts = ["ha " * 300_000]
    assert measure_peak_mb(lambda: collect_shuffle_records(texts, heavy=True)) < 150
    assert collect_shuffle_records(texts, heavy=True).nbytes < 5 * len(texts[0])


def test_sorts_frequent_anchor_windows_in_bounded_memory():
    rng = random.Random(8)
    passage = rng.randbytes(60)
    bucket = collect_shuffle_records(
        [rng.randbytes(12) + passage + rng.randbytes(12) for _ in range(80_000)]
    )
    assert (
        measure_peak_mb(lambda: list(suffixes._find_bucket_duplicates(50, bucket)))
        < 100
    )


def test_matches_brute_force_with_small_batches_and_repeats_within_documents(
    monkeypatch,
):
    monkeypatch.setattr(suffixes, "PORTION_BYTES", 3_000)
    monkeypatch.setattr(suffixes, "PORTION_WINDOWS", 40)
    rng = random.Random(9)
    passages = [generate_text(rng, 14) for _ in range(6)] + ["ha " * 40]
    texts = [
        "".join(
            rng.choice(passages) + generate_text(rng, rng.randint(0, 3))
            for _ in range(6)
        )
        for _ in range(12)
    ]
    expected = [
        kept_bytes
        for _, _, kept_bytes in reference_substring_dedup(list(enumerate(texts)), 50)
    ]
    for heavy in (False, True):
        kept_bytes = [dict(enumerate(text.encode())) for text in texts]
        for duplicate in pa.Table.from_batches(
            suffixes._find_bucket_duplicates(50, collect_shuffle_records(texts, heavy))
        ).to_pylist():
            for offset in range(*divmod(duplicate["range"], 1 << 32)):
                kept_bytes[duplicate["id"]].pop(offset, None)
        assert [bytes(doc_bytes.values()) for doc_bytes in kept_bytes] == expected

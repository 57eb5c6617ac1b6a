"""Small synthetic corpora and pure-Python reference implementations of the exact operators."""

import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
TABLES = ("documents", "embeddings", "conversations", "labels", "benchmark")


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ke di mo lu sa te ri no vu pa ze",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's id, removed spans and remaining bytes after substring deduplication."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results


def reference_jaccard_clusters(
    rows: list[tuple], n: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    """Return each document's id, shingle count, connected component and degree in the Jaccard similarity graph."""
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles.append(
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        )
    nodes = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if len(shingles[a] & shingles[b])
        >= min_jaccard * len(shingles[a] | shingles[b])
    ]
    components = [doc_id for doc_id, _ in rows]
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (rows[i][0], len(shingles[i]), components[i], degrees[i])
        for i in range(len(rows))
    ]


def measure_peak_mb(func) -> float:
    """Return the peak memory, in MB, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()

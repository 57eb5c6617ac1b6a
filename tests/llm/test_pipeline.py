import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import make_arrow_table, records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, domain int"


def write_test_corpus(data_dir, documents, items):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(20)]
    question = generate_text(rng, 30)
    texts = [
        f"Accept all cookies\n{text}" if doc_id < 5 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        None,
        "12345",
        "Accept all cookies",
        clean_texts[7],
        apply_random_edits(rng, clean_texts[8], 1),
        f"{generate_text(rng, 50)} {question}",
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "src0"}
        for doc_id, text in enumerate(texts)
    ]
    rows[9] |= {"lang": None, "source": None}
    data_dir = write_test_corpus(tmp_path, [*rows, rows[10]], [(1, question)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = records(docs)
        assert (
            name == "mixing" or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )

    remaining_bad_ids = {
        name: sorted({row["doc_id"] for row in output} - set(range(20)))
        for name, output in outputs.items()
    }
    assert list(remaining_bad_ids.values()) == [
        [22, 23, 24, 25],
        [23, 24, 25],
        [25],
        [],
        [],
    ]
    cleaned = sorted(
        (row["doc_id"], row["text"], row["lang"], row["n_chars"])
        for row in outputs["decontamination"]
    )
    assert cleaned == [
        (doc_id, text, "en", len(text)) for doc_id, text in enumerate(clean_texts)
    ]
    assert sum(row["tokens_taken"] for row in outputs["mixing"]) == 20 * 150
    assert sorted(
        row["epoch"] for row in outputs["mixing"] if row["source"] is None
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 4, 4, 5, 6, None]),
        ("line_dedup", [1, 2, 3, 4, 4, 5, 6, None]),
        ("near_duplicates", [1, 2, 3, 4, 6, None]),
        ("decontamination", [1, 2, 4, 4, 5, 6, None]),
        ("mixing", [3, 4, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, kept_ids
):
    rng = random.Random(2)
    question = generate_text(rng, 30)
    duplicate_text = generate_text(rng, 40)
    texts = {
        1: None,
        2: "",
        3: f"{generate_text(rng, 200_000)} {question}",
        4: duplicate_text,
        None: generate_text(rng, 40),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "src0"}
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[3],
        {"doc_id": 5, "text": duplicate_text},
        {"doc_id": 6, "text": generate_text(rng, 40), "score": 1, "domain": 2},
    ]
    data_dir = write_test_corpus(tmp_path, rows, [(1, question), (2, None)])

    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert "score" not in result.columns
    output_rows = sorted(
        (row for row in records(result) if not row.get("epoch")),
        key=lambda row: str(row["doc_id"]),
    )
    assert [row["doc_id"] for row in output_rows] == kept_ids
    assert {(row["doc_id"], row["text"]) for row in output_rows} <= {
        (row["doc_id"], row["text"]) for row in rows
    }


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_test_corpus(tmp_path, [], [])).isEmpty()

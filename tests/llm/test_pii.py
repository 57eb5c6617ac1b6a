"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import jobs, pii
from tests.llm.corpus import DOCUMENTS_SCHEMA, read_table_rows
from tests.support import executed_plan, frame, records


def luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(pii.synthetic_examples(spark))


def run_redaction(spark, model, texts):
    return sorted(
        records(pii.redact(frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model)),
        key=lambda row: row["doc_id"],
    )


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) ",
        "555",
        "0001",
        "1.2.",
        "256",
        "😀",
    ]
    fragments.append("4111111111111111")
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)
    ] + ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    result = run_redaction(spark, model, texts)
    spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["certain"]
        ]
        for row in result
    ]
    assert spans == [reference_pii_spans(text) for text in texts]
    assert {span[0] for doc_spans in spans for span in doc_spans} == set(
        REFERENCE_PATTERNS
    )


def test_classifies_candidates_by_format_and_context(spark, model):
    digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    cases = {
        "Call 555-0100 or (202) 555-0143.": "Call [PHONE] or [PHONE].",
        "Part 555-0100 was sold from 1990-2020.": None,
        f'token = "{digest}"': 'token = "[SECRET]"',
        f"see commit {digest}": None,
        "Born on 12/03/1985.": "Born on [BIRTH_DATE].",
        "Published on 12/03/1985.": None,
        "SSN: 000-12-3456": "SSN: [NATIONAL_ID]",
        "Write to pat [at] example [dot] org": "Write to [EMAIL]",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "4111111111111112 at 10:30:15": None,
        "é😀 +1 (202) 555-0143, pat@example.org": "é😀 [PHONE], [EMAIL]",
    }
    assert [row["redacted"] for row in run_redaction(spark, model, cases)] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = pii.synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    outcomes = [
        (bool(row["truth"]), bool(row["spans"]))
        for row in records(pii.redact(examples, model))
    ]
    true_positives = outcomes.count((True, True))
    assert true_positives > 0.95 * sum(
        label for label, _ in outcomes
    ) and true_positives > 0.95 * sum(pred for _, pred in outcomes)


def test_handles_null_empty_duplicate_and_very_long_texts(spark, model):
    adversarial = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "b." * 100_000,
        "a@b.cc " * 20_000,
    ]
    result = run_redaction(spark, model, [None, "", "a@b.cc", "a@b.cc", *adversarial])
    expected = [
        "",
        "",
        "[EMAIL]",
        "[EMAIL]",
        *adversarial[:3],
        "[EMAIL].",
        "[EMAIL] " * 20_000,
    ]
    assert [row["redacted"] for row in result] == expected


def test_preserves_colliding_columns_and_plan_has_no_python_udf_or_shuffle(
    spark, model
):
    documents = frame(
        spark, "text string, one int, spans int, kind int", [("ip 192.0.2.1", 1, 2, 3)]
    )
    result = pii.redact(documents, model)
    assert records(result.drop("spans", "text")) == [
        {"one": 1, "kind": 3, "redacted": "ip [IP]"}
    ]
    assert not re.search("Python|Arrow|Exchange", executed_plan(result))


def test_untrained_model_redacts_only_rule_based_spans_and_handles_empty_input(spark):
    untrained = pii.fit(
        frame(
            spark, "text string, spans array<struct<start:int,end:int>>", [(None, None)]
        )
    )
    assert (
        run_redaction(spark, untrained, ["SSN: 000-12-3456, a@b.cc"])[0]["redacted"]
        == "SSN: 000-12-3456, [EMAIL]"
    )
    assert run_redaction(spark, untrained, []) == []


def test_job_hashes_rule_based_spans_and_does_not_flag_clean_documents(
    spark, small_dir
):
    results_by_id = {
        row["doc_id"]: row for row in records(jobs.detect_pii(spark, small_dir))
    }
    for document in read_table_rows(small_dir, "documents"):
        row, spans = results_by_id[document["doc_id"]], reference_pii_spans(
            document["text"]
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            "secret:" in row["spans"]
            if 'token = "' in document["text"].lower()
            else row["spans"] == serialized
        )

"""All benchmark questions in these tests are synthetic."""

import random

import pytest

from tallyhouse.llm import decontamination, jobs
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, read_table_rows
from tests.support import NO_BROADCAST, frame, records, settings, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} baskets of plums, then {1} walks the same {5} {4} back home with "
    "half of them. If {6} keeps the rest, how many baskets are left?"
)
QUESTION = TEMPLATE.format("Maria", "Jonas", 12, 40, "km", 12, "Maria")


def run_contamination_check(spark, texts, items=((1, QUESTION),)):
    flagged = decontamination.flag_contaminated(
        frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        frame(spark, ITEMS_SCHEMA, items),
    )
    return sorted(records(flagged), key=lambda row: row["doc_id"])


def test_flags_copies_and_consistent_variants(spark):
    rng = random.Random(1)
    copies = [
        f"{generate_text(rng, 300_000)} {QUESTION}",
        QUESTION.upper(),
        QUESTION.lower().replace(" ", " |\n"),
    ]
    variants = [TEMPLATE.format("Ana", "Li", "3.5", "six", "miles", "3.5", "Ana")]
    result = run_contamination_check(spark, copies + variants)
    matches = [
        (row["item_ids"], row["n_matched_terms"], row["reparameterised"])
        for row in result
    ]
    assert matches == [([1], 36, False)] * 3 + [([1], 36, True)]


def test_ignores_inconsistent_slots_type_mismatches_and_short_overlaps(spark):
    texts = [
        TEMPLATE.format("Ana", "Li", 3, 6, "miles", 4, "Ana"),
        TEMPLATE.format("Ana", "Li", 3, 6, "miles", 3, "Li"),
        TEMPLATE.format("Ana", "Ana", 3, 6, "miles", 3, "Ana"),
        TEMPLATE.format(1, 2, "Ana", "Li", "Bo", "Ana", 1),
        " ".join(QUESTION.split()[:12]),
        " ".join(QUESTION.split()[:13]),
    ]
    assert [row["contaminated"] for row in run_contamination_check(spark, texts)] == [
        False
    ] * 5 + [True]


def test_matches_names_and_numbers_with_different_word_counts(spark):
    template = "{0} gives away about {1} sacks of rice, {2} buys them for {3} and then asks {0} for the other {4} as well."
    item = template.format("Maria", 12, "Jonas", 40, 12)
    multiword = template.format(
        "Mary Ann", "twenty five", "Dr. Li Wei", "3/4", "twenty five"
    )
    inconsistent = template.format(
        "Mary Ann", "twenty five", "Dr. Li Wei", "3/4", "twenty six"
    )
    result = run_contamination_check(
        spark, [f"Question: {multiword} Answer: 20", inconsistent], [(1, item)]
    )
    assert [(row["n_matched_terms"], row["reparameterised"]) for row in result] == [
        (23, True),
        (0, False),
    ]
    assert run_contamination_check(spark, [item], [(1, multiword)])[0][
        "reparameterised"
    ]


def test_exact_copy_with_adjacent_names_is_not_a_variant(spark):
    item = "Maria has more plums than there are baskets in the shed, so who should carry them for Maria"
    result = run_contamination_check(
        spark, [f"Ask Jonas. {item}? Nobody knows."], [(1, item)]
    )
    assert [(row["contaminated"], row["reparameterised"]) for row in result] == [
        (True, False)
    ]


def test_common_phrase_counts_towards_match_without_join_explosion(spark, monkeypatch):
    rng = random.Random(2)
    phrase = "which of the following is the best answer to"
    items = [(item_id, f"{phrase} {generate_text(rng, 10)}") for item_id in range(100)]
    items += [
        (item_id, TEMPLATE.format("Ana", "Li", item_id, 6, "km", item_id, "Ana"))
        for item_id in range(100, 140)
    ]
    words = items[7][1].split()
    texts = [" ".join(words), " ".join(words[:13]), " ".join(words[:12]), QUESTION]
    texts += [f"{generate_text(rng, 10)} {phrase}" for _ in range(200)]

    join_row_counts = []
    original_consistent_passages = decontamination._consistent_passages

    def consistent_passages_spy(joined):
        join_row_counts.append(joined.count())
        return original_consistent_passages(joined)

    monkeypatch.setattr(
        decontamination, "_consistent_passages", consistent_passages_spy
    )
    matches = [
        (row["item_ids"], row["n_matched_terms"])
        for row in run_contamination_check(spark, texts, items)
    ]
    assert (
        matches
        == [([7], 19), ([7], 13), ([], 0), (list(range(100, 140)), 40 * 36)]
        + [([], 0)] * 200
    )
    assert join_row_counts[0] < 200 * 100 / 4


def test_flags_variants_of_slot_heavy_questions(spark):
    distance_template = (
        "{0} ran {1} {2} on {3} and {4} {2} on {5}. How far did {6} run?"
    )
    payment_template = (
        "{0} paid {1}{2}, {1}{3} and {1}{4} on {5}, {6} paid {1}{7}, {1}{8} and {1}{9}."
    )
    items = [
        distance_template.format("Tom", 5, "km", "Monday", 3, "Tuesday", "Tom"),
        "What is 15% of 80 dollars?",
        payment_template.format("Tom", "$", 1, 2, 3, "Monday", "Li", 4, 5, 6),
    ]
    variants = [
        distance_template.format("Ann", 7, "miles", "Friday", 2, "Sunday", "Ann"),
        "What is 20% of 45 euros?",
        payment_template.format("Ann", "€", 11, 12, 13, "Friday", "Bo", 14, 15, 16),
    ]
    multiword = distance_template.format(
        "Mary Ann", "twenty five", "miles", "Friday", 2, "Sunday", "Mary Ann"
    )
    non_matches = [
        distance_template.format("Ann", 7, "miles", "Friday", 2, "Sunday", "Bo"),
        variants[2].rpartition(" and")[0],
    ]
    result = run_contamination_check(
        spark, [*variants, multiword, *non_matches], enumerate(items)
    )
    assert [row["item_ids"] for row in result] == [[0], [1], [2], [0], [], []]
    assert [row["n_matched_terms"] for row in result[:3]] == [16, 7, 20]
    assert all(row["reparameterised"] for row in result[:4])


@pytest.mark.parametrize("rare_up_to", [1, 32])
def test_number_list_matches_only_after_its_question_regardless_of_frequency(
    spark, monkeypatch, rare_up_to
):
    def make_number_list(start):
        return ", ".join(map(str, range(start, start + 20)))

    monkeypatch.setattr(decontamination, "RARE_UP_TO", rare_up_to)
    question = "find the mean of all these numbers here"
    slot_heavy_item = "Tom walked 5 km on Monday and 3 km on Tuesday and 4 km on Friday"
    items = [
        (1, f"{question} {make_number_list(0)}"),
        (2, f"{question} {make_number_list(20)}"),
        (3, slot_heavy_item),
    ]
    texts = [
        f"{question} {make_number_list(50)}",
        make_number_list(50),
        f"{make_number_list(50)} is no way to {question}",
        slot_heavy_item,
    ]
    matches = [
        (row["item_ids"], row["n_matched_terms"], row["reparameterised"])
        for row in run_contamination_check(spark, texts, items)
    ]
    assert matches == [
        ([1, 2], 56, True),
        ([], 0, False),
        ([], 0, False),
        ([3], 16, False),
    ]


def test_handles_short_empty_duplicate_and_slot_only_items(spark):
    numbers = " ".join(map(str, range(20)))
    items = [
        (1, "why is the sky blue"),
        (1, "why is the sky blue"),
        (2, "the sky"),
        (3, None),
        (4, ""),
        (5, numbers),
    ]
    texts = [
        "So, why is the sky blue?",
        "why is the",
        "sky blue",
        numbers,
        " ".join(map(str, range(50, 70))),
        QUESTION,
    ]
    with settings(spark, NO_BROADCAST):
        result = run_contamination_check(spark, texts, [*items, (None, QUESTION)])
    assert [row["item_ids"] for row in result] == [[1], [], [], [5], [], []]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    documents = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None), (2, ""), (3, QUESTION), (3, QUESTION), (None, QUESTION)],
    )
    documents = documents.selectExpr(
        "*", "7 AS size", "8 AS owner", "'old' AS contaminated"
    )
    flagged = decontamination.flag_contaminated(
        documents, frame(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    expected = [
        (1, 7, False),
        (2, 7, False),
        (3, 7, True),
        (3, 7, True),
        (None, 7, True),
    ]
    assert to_sorted_tuples(
        flagged.select("doc_id", "size", "contaminated")
    ) == to_sorted_tuples(expected)


def test_handles_empty_inputs(spark):
    assert run_contamination_check(spark, []) == []
    assert not run_contamination_check(spark, [QUESTION], items=[])[0]["contaminated"]


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        (item["item_id"], item["text"].upper())
        for item in read_table_rows(medium_dir, "benchmark")
    ]
    texts = [
        (row["doc_id"], row["text"].upper())
        for row in read_table_rows(medium_dir, "documents")
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert to_sorted_tuples(
        jobs.detect_benchmark_contamination(spark, medium_dir).select(
            "doc_id", "item_ids"
        )
    ) == to_sorted_tuples(expected)

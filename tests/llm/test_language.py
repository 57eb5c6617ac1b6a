"""The three languages in these tests are synthetic."""

import random

import pytest

from tallyhouse.llm import jobs, language
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, read_table_rows
from tests.support import frame, records, to_sorted_tuples

SYLLABLES = {
    "aa": "ba ke di mo lu sa te",
    "bb": "schö tz ung ei ke ch",
    "cc": "жи ра но ку ве ст",
}


def written(seed, **word_counts):
    rng = random.Random(seed)
    return "\n".join(
        generate_text(rng, n_words, SYLLABLES[lang])
        for lang, n_words in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (written(seed, **{lang: 50}), lang) for seed in range(30) for lang in SYLLABLES
    ]
    return language.fit(
        frame(
            spark,
            "text string, lang string",
            [*rows, (None, "aa"), ("unlabelled", None)],
        )
    )


def run_language_identification(spark, model, texts, **options):
    rows = records(
        language.identify(
            frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model, **options
        )
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    mixes = [
        {"bb": 200},
        {"aa": 140, "bb": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"cc": 150_000, "aa": 50_000},
    ]
    result = run_language_identification(
        spark, model, [written(1, **mix) for mix in [*mixes, {"aa": 199, "cc": 1}]]
    )
    for mix, row in zip([*mixes, {"aa": 200}], result, strict=True):
        proportions = {entry["lang"]: entry["proportion"] for entry in row["languages"]}
        assert list(proportions) == list(mix) and row["lang_pred"] == next(iter(mix))
        assert proportions == pytest.approx(
            {lang: n / sum(mix.values()) for lang, n in mix.items()}, abs=0.03
        )
        assert row["score"] == pytest.approx(proportions[row["lang_pred"]])


def test_high_penalty_selects_single_language(spark, model):
    [row] = run_language_identification(
        spark, model, [written(1, aa=140, bb=60)], penalty=1e6
    )
    assert row["languages"] == [{"lang": "aa", "proportion": 1.0}]


def test_texts_without_letters_are_undetermined(spark, model):
    result = run_language_identification(
        spark, model, [None, "", "12 + 3 = 15 € 😀", "KEDI!!", "KEDI!!", "7漢7"]
    )
    assert [
        (row["lang_pred"], row["score"], row["languages"]) for row in result[:3]
    ] == [("und", 0, [])] * 3
    assert [row["lang_pred"] for row in result[3:5]] == ["aa", "aa"] and result[5][
        "lang_pred"
    ] in SYLLABLES


def test_breaks_ties_alphabetically(spark):
    tied_model = language.fit(
        frame(
            spark,
            "text string, lang string",
            [("same words", "y"), ("same words", "x")],
        )
    )
    assert [
        (row["lang_pred"], row["score"])
        for row in run_language_identification(spark, tied_model, ["same"])
    ] == [("x", 0.5)]


def test_handles_empty_inputs(spark, model):
    untrained = language.fit(frame(spark, "text string, lang string", []))
    assert (
        run_language_identification(spark, untrained, ["words"])[0]["lang_pred"]
        == "und"
    )
    assert run_language_identification(spark, model, []) == []


def test_filter_drops_unwanted_undetermined_and_evenly_mixed_languages(spark, model):
    texts = [
        written(1, aa=50),
        written(1, bb=50),
        "123",
        written(1, aa=50, bb=50, cc=50),
    ]
    documents = frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "'old' AS score", "1 AS `a.b`"
    )
    assert to_sorted_tuples(
        language.filter_by_language(documents, model).select("doc_id", "`a.b`")
    ) == [(0, 1), (1, 1)]
    assert to_sorted_tuples(
        language.filter_by_language(documents, model, wanted=["bb"]).select("doc_id")
    ) == [(1,)]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    held_out = [
        row
        for row in records(jobs.identify_document_languages(spark, medium_dir))
        if row["held_out"]
    ]
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out)
        >= 0.98 * len(held_out)
        > 100
    )

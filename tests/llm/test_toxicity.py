"""Tests for the toxicity classifier. The insults in the test data are made-up words."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tallyhouse.llm import jobs, toxicity
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, read_table_rows
from tests.support import NO_BROADCAST, frame, records, settings, to_sorted_tuples

LABELLED_SCHEMA = "text string, toxic int"


def generate_examples(seed, count):
    """Yield (text, label) pairs. Toxic texts contain insults, or two benign words in an order unique to that class."""
    rng = random.Random(seed)
    for i in range(count):
        toxic = i % 4 == 0
        phrases = ["you grobnak", "snarfle", "go away"] if toxic else ["away go", "you"]
        yield " ".join(
            f"{generate_text(rng, 12)} {rng.choice(phrases)}" for _ in range(4)
        ), int(toxic)


def reference_trigrams(text):
    tokens = ["", "", *text.split()]
    return [
        (a, b, word)
        for a, b, token in zip(tokens, tokens[1:], tokens[2:])
        for word in {token, token[:5]}
    ]


def reference_bigram_counts(texts):
    hash_buckets = defaultdict(list)
    for prev_token, *bigram in (
        trigram for text in texts for trigram in reference_trigrams(text)
    ):
        hash_buckets[tuple(bigram)].append(
            (xxhash.xxh3_64_intdigest(prev_token.encode()) >> 32) % 32
            if prev_token
            else 0
        )
    distinct_estimates = [round(-32 * math.log(1 - n / 32)) for n in range(32)] + [
        math.inf
    ]
    return Counter(
        {
            bigram: min(len(buckets), distinct_estimates[len(set(buckets))])
            for bigram, buckets in hash_buckets.items()
        }
    )


def fit_reference_models(rows):
    """Fit a bigram model per class and return a function that computes P(word | class, context)."""
    bigram_counts = [
        reference_bigram_counts(text for text, toxic in rows if toxic == c)
        for c in (0, 1)
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    context_counts = [
        Counter(context for context, _ in counts.elements()) for counts in bigram_counts
    ]
    n_types = [len(counts) for counts in bigram_counts]
    pooled_counts = continuation_counts[0] + continuation_counts[1]

    def is_significant(observed, expected):
        if not all(expected):
            return False
        odds = expected[1] / expected[0]
        odds = min(
            max(observed[1] / observed[0] if observed[0] else math.inf, odds / 3),
            odds * 3,
        )
        log_ratios = (
            n * math.log(n * (1 + odds) / weight / sum(observed))
            for n, weight in zip(observed, (1, odds))
            if n
        )
        return 2 * sum(log_ratios) > math.log(sum(n_types))

    significant_words = {
        word
        for word in pooled_counts
        if is_significant([counts[word] for counts in continuation_counts], n_types)
    }
    significant_total = sum(pooled_counts[word] for word in significant_words)

    def unigram_prob(c, word):
        if word in significant_words:
            backoff_mass = (
                0.75 * len(significant_words & continuation_counts[c].keys()) + 1
            )
            return (
                max(continuation_counts[c][word] - 0.75, 0)
                + backoff_mass * pooled_counts[word] / significant_total
            ) / (n_types[c] + 2)
        remaining_mass = (
            n_types[c] - sum(continuation_counts[c][w] for w in significant_words) + 1
        ) / (n_types[c] + 2)
        return (
            remaining_mass
            * (pooled_counts[word] or 1)
            / (sum(n_types) - significant_total + 1)
        )

    significant_bigrams = [
        (context, word)
        for (context, word), n in (bigram_counts[0] + bigram_counts[1]).items()
        if n > 1
        and is_significant(
            [counts[context, word] for counts in bigram_counts],
            [context_counts[c][context] * unigram_prob(c, word) for c in (0, 1)],
        )
    ]

    def bigram_prob(c, context, word):
        discounted_probs = {
            w: max(bigram_counts[c][u, w] - 0.75, 0) / context_counts[c][u]
            for u, w in significant_bigrams
            if u == context
        }
        return discounted_probs.get(word, 0) + (
            1 - sum(discounted_probs.values())
        ) * unigram_prob(c, word)

    assert ("go", "away") in significant_bigrams
    assert all(
        math.isclose(
            sum(bigram_prob(c, "go", word) for word in [*pooled_counts, "unseen"]), 1
        )
        for c in (0, 1)
    )
    return bigram_prob


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*generate_examples(1, 400), (None, 1), ("snarfle", None)],
        ).repartition(3)
    )


def test_log_ratios_match_reference_models_and_classify_held_out_texts(spark, model):
    bigram_prob = fit_reference_models(list(generate_examples(1, 400)))
    for row in records(
        toxicity.score(frame(spark, LABELLED_SCHEMA, generate_examples(2, 80)), model)
    ):
        log_ratios = [
            math.log(bigram_prob(1, *bigram) / bigram_prob(0, *bigram))
            for _, *bigram in reference_trigrams(row["text"])
        ]
        assert row["log_ratio"] == pytest.approx(sum(log_ratios) / len(log_ratios))
        assert (row["score"] >= 0.5) == row["toxic"]


def test_score_handles_edge_cases_long_texts_and_column_name_collisions(spark, model):
    long_text = generate_text(random.Random(3), 100_000)
    texts = [
        None,
        "",
        "?!",
        "SNARFLING!!",
        "SNARFLING!!",
        long_text,
        long_text + " you grobnak" * 10_000,
    ]
    documents_df = frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "'old' AS score", "1 AS label"
    )
    scores = [
        score
        for _, score in to_sorted_tuples(
            toxicity.score(documents_df, model).select("doc_id", "score")
        )
    ]
    assert (
        scores[:3] == [0, 0, 0]
        and 0.5 < scores[3] == scores[4] <= 1
        and scores[5] < 0.5 < scores[6]
    )
    assert toxicity.score(frame(spark, DOCUMENTS_SCHEMA, []), model).isEmpty()


def test_model_too_large_to_broadcast_is_joined_untruncated_with_same_scores(
    spark, model, monkeypatch
):
    texts = [
        None,
        "",
        "?!",
        "unseen",
        "SNARFLING!!",
        "SNARFLING!!",
        *(text for text, _ in generate_examples(2, 80)),
    ]
    documents_df = frame(spark, DOCUMENTS_SCHEMA, enumerate(texts)).selectExpr(
        "*", "'old' AS score", "1 AS size", "2 AS ratio"
    )
    monkeypatch.setattr(toxicity, "SENT_UP_TO", 1)
    with settings(spark, NO_BROADCAST):
        large_model = toxicity.fit(
            frame(
                spark,
                LABELLED_SCHEMA,
                [*generate_examples(1, 400), (None, 1), ("snarfle", None)],
            )
        )
        joined_rows = to_sorted_tuples(toxicity.score(documents_df, large_model))
    assert isinstance(model.ratios, toxicity.BroadcastLogRatios) and isinstance(
        large_model.ratios, toxicity.StoredLogRatios
    )
    assert [table.count() for table in large_model.ratios[:3]] == [
        len(table.keys) for table in model.ratios[:3]
    ]
    assert joined_rows == [
        pytest.approx(row)
        for row in to_sorted_tuples(toxicity.score(documents_df, model))
    ]
    assert toxicity.score(frame(spark, DOCUMENTS_SCHEMA, []), large_model).isEmpty()


def test_large_vocabulary_retains_all_significant_words(spark):
    n_words = 500_010
    class_count_exprs = ("id % 2 * 100 AS toxic", "(1 - id % 2) * 100 AS ordinary")
    counts_df = spark.range(n_words).selectExpr(
        "nullif(id, id) AS context", "id AS word", *class_count_exprs
    )
    log_ratios = toxicity._estimate_log_ratios(
        counts_df, dict.fromkeys(toxicity.CLASSES, n_words * 50)
    )
    assert (log_ratios.words.values > 0).tolist() == [False, True] * (n_words // 2)


def test_duplicate_toxic_examples_do_not_flag_their_benign_text(spark):
    benign_text = generate_text(random.Random(4), 60)
    model = toxicity.fit(
        frame(
            spark,
            LABELLED_SCHEMA,
            [*generate_examples(1, 400), *[(f"{benign_text} snarfle", 1)] * 1000],
        )
    )
    assert (
        toxicity.score(frame(spark, DOCUMENTS_SCHEMA, [(1, benign_text)]), model)
        .first()
        .score
        < 0.5
    )


@pytest.mark.parametrize(
    "rows, expected", [([], 0), ([("calm words", 0)], 0), ([("snarfle", 1)], 2 / 3)]
)
def test_score_is_constant_when_a_class_is_missing(spark, rows, expected):
    model = toxicity.fit(frame(spark, LABELLED_SCHEMA, rows))
    assert toxicity.score(
        frame(spark, DOCUMENTS_SCHEMA, [(1, "any text")]), model
    ).first().score == pytest.approx(expected)


def test_with_labels_uses_max_label_per_document(spark):
    labels_df = frame(
        spark, "doc_id long, toxic int", [(1, 0), (1, 1), (2, None), (None, 1), (3, 0)]
    )
    documents_df = frame(
        spark,
        "doc_id long, toxic string",
        [(1, "x"), (2, "x"), (None, "x"), (3, "x"), (4, "x")],
    )
    assert to_sorted_tuples(toxicity.with_labels(documents_df, labels_df)) == [
        (1, 1),
        (3, 0),
    ]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = {
        row["doc_id"]: row for row in records(jobs.score_toxicity(spark, medium_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in read_table_rows(medium_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    for toxic, min_recall in ((0, 0.95), (1, 0.7)):
        class_predictions = [
            predictions[label["doc_id"]]["predicted"]
            for label in labels
            if label["toxic"] == toxic
        ]
        assert class_predictions.count(toxic) >= min_recall * len(class_predictions) > 0

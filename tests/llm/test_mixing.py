import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import MixtureLevel, MixtureConfig
from tests.support import frame, records, settings, to_sorted_tuples

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, tokens long"


def run_mixing(documents, config):
    sampled = records(mixing.sample_mixture(documents, config, F.col("tokens")))
    return sorted(sampled, key=lambda row: (row["source"] or "", row["token_offset"]))


@pytest.mark.parametrize(
    "budget, expected",
    [
        (81, [11, 10, 20, 40]),  # Every source has enough tokens to meet its quota.
        (
            400,
            [20, 80, 100, 200],
        ),  # One source is exhausted, so its sibling covers the shortfall.
        (
            1200,
            [20, 200, 380, 600],
        ),  # Its language is exhausted, so the domain's other language covers the shortfall.
        (
            3000,
            [20, 200, 600, 2180],
        ),  # Quota is reallocated across domains only once a domain is exhausted.
        (10**6, [20, 200, 600, 10_000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, expected):
    token_counts = [
        ("a", "de", "s1", 10),
        ("a", "de", "s2", 100),
        ("a", "en", "s3", 300),
        ("b", None, "s4", 5000),
    ]
    token_counts.append(("a", "de", "off", 999))
    leaves = frame(
        spark,
        "level_0 string, level_1 string, level_2 string, supply long",
        token_counts,
    )
    config = MixtureConfig(
        [
            MixtureLevel("domain"),
            MixtureLevel("lang"),
            MixtureLevel("source", {"off": 0}),
        ],
        max_epochs=2,
    )
    assert [
        row[1]
        for row in to_sorted_tuples(
            mixing.compute_token_quotas(leaves, config, budget).select(
                "level_2", "quota"
            )
        )
    ] == expected


def test_fills_each_leaf_quota_exactly_from_deterministically_shuffled_epochs(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "rare" if doc_id % 20 == 0 else "hot", rng.randint(1, 99))
        for doc_id in range(2000)
    ]
    documents = frame(spark, TOKEN_COUNTS_SCHEMA, rows)
    config = MixtureConfig([MixtureLevel("source", {"hot": 3})], budget=50_000)
    result = run_mixing(documents, config)
    for source, quota in (("hot", 37_500), ("rare", 12_500)):
        source_rows = [row for row in result if row["source"] == source]
        assert [*(row["token_offset"] for row in source_rows), quota] == [
            0,
            *accumulate(row["tokens_taken"] for row in source_rows),
        ]
        assert all(row["tokens_taken"] == row["tokens"] for row in source_rows[:-1])
    epochs = [
        [
            row["doc_id"]
            for row in result
            if (row["source"], row["epoch"]) == ("rare", n)
        ]
        for n in range(3)
    ]
    assert (
        sorted(epochs[0]) == sorted(epochs[1]) == list(range(0, 2000, 20))
        and epochs[0] != epochs[1]
    )
    assert 0 < len(set(epochs[2])) == len(epochs[2]) < 100

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            run_mixing(
                frame(spark, TOKEN_COUNTS_SCHEMA, rows[::-1]).repartition(5), config
            )
            == result
        )
    assert (
        run_mixing(documents, MixtureConfig(config.levels, config.budget, seed=1))
        != result
    )


def test_handles_nulls_duplicates_huge_documents_and_column_name_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "a", 0),
        (None, None, 7),
        (4, None, 10**10),
    ]
    documents = frame(spark, TOKEN_COUNTS_SCHEMA, rows).selectExpr(
        "*", "'old' AS epoch", "1 AS key", "2 AS level_0"
    )
    result = run_mixing(
        documents, MixtureConfig([MixtureLevel("source")], budget=10**12, max_epochs=2)
    )
    assert Counter(
        (row["doc_id"], row["tokens_taken"], row["key"]) for row in result
    ) == {
        (1, 5, 1): 2,
        (None, 7, 1): 2,
        (4, 10**10, 1): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        run_mixing(
            frame(spark, TOKEN_COUNTS_SCHEMA, []),
            MixtureConfig([MixtureLevel("source")]),
        )
        == []
    )


def test_word_count_splits_on_whitespace(spark):
    texts = frame(
        spark, "text string", [(None,), ("",), (" a\nb  c ",), ("w " * 200_000,)]
    )
    assert [
        row[0] for row in texts.select(mixing.word_count(F.col("text"))).collect()
    ] == [None, 0, 3, 200_000]


def test_rejects_invalid_configs():
    for make_config in (
        lambda: MixtureConfig([]),
        lambda: MixtureConfig([MixtureLevel("a")], -1),
        lambda: MixtureLevel("a", {"b": -1}),
    ):
        with pytest.raises(ValueError):
            make_config()

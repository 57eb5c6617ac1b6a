"""Score toxicity with the likelihood ratio of two Kneser-Ney language models, trained on toxic and ordinary text.

Each class has an interpolated bigram model (Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998)::

    P(w | u) = (count(u w) - D) / count(u) + backoff(u) * P(w)
    P(w)     = (contexts(w) - D) / bigram types + backoff * pooled(w)

``contexts(w)`` is the number of distinct terms that precede ``w`` in the class, and ``pooled`` is the same count over
both classes. Similarly, a bigram is counted once per distinct preceding term, so duplicated passages carry no extra
weight. Class-specific counts are kept only for discriminative n-grams: those that are several times more frequent in
one class, with statistical significance. Rare and neutral n-grams give all their probability mass to the pooled backoff
distribution, where they favour neither class. The mean log-likelihood ratio is then calibrated to a probability.

The words ``w`` are a text's lowercased terms plus the stems of long terms, so that unseen inflections still contribute;
``u`` is the preceding term. Both are identified by 32-bit hashes. Counts cover every labelled document.

The models are materialized tables containing every discriminative n-gram. Small models are broadcast to each task.
Larger ones are joined to each text's bigram counts, which gives the same scores.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    look_up,
    lengths_to_run_ids,
    find_runs,
    iter_text_slices,
)
from tallyhouse.llm.buckets import Buckets, KeyedBatches, KeyShard
from tallyhouse.llm.calibration import Calibration, calibrate
from tallyhouse.llm.frames import (
    stored,
    text_or_empty,
    use_small_batches,
    with_struct_fields,
    with_lookup_fields,
)
from tallyhouse.llm.tokens import hash_vocabulary, terms
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import run_with_metrics

CLASSES = ("toxic", "ordinary")
SKETCHES = ("toxic_sketch", "ordinary_sketch")
DISCOUNT = 0.75
STEM_LETTERS = 5

# A discriminative n-gram is at least this many times as frequent in one class as expected.
MIN_CONTRAST = 3

# Size of the sketch that counts a bigram's distinct preceding terms. A saturated sketch leaves the count uncapped.
SKETCH_BITS = 32

# For the calibration histogram, log ratios are rounded to this many decimals and clipped to plus or minus this bound.
RATIO_DECIMALS, RATIO_BOUND = 3, 20.0

# Maximum number of log ratios (16 bytes each) to broadcast to every task. Does not affect results.
SENT_UP_TO = 1_500_000


class LogRatios(NamedTuple):
    """Log ratios of toxic to ordinary probability, sorted by key."""

    keys: np.ndarray = np.empty(0, np.int64)
    values: np.ndarray = np.empty(0)


class BroadcastLogRatios(NamedTuple):
    """In-memory log ratios, small enough to broadcast to every task."""

    bigrams: LogRatios = LogRatios()
    leftovers: LogRatios = LogRatios()
    words: LogRatios = LogRatios()
    other_words: float = 0.0

    def with_result(
        self, rows: DataFrame, text: Column, result_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the struct fields that ``result_fn`` builds from each text's mean log ratio (null if it has no terms)."""

        def compute_means(texts: pa.Array) -> pa.Array:
            return pa.array(self.mean_ratios(texts), from_pandas=True)

        return with_struct_fields(
            rows, result_fn(F.arrow_udf(compute_means, "double")(text))
        )

    def mean_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per word, or NaN if it has no terms."""
        means = np.full(len(texts), np.nan)
        for text_slice in iter_text_slices(texts):
            _, contexts, words, counts = _extract_trigrams(texts[text_slice])
            backoff_ratios = look_up(*self.leftovers, contexts, 0.0) + look_up(
                *self.words, words, self.other_words
            )
            ratios = look_up(*self.bigrams, contexts << 32 | words, backoff_ratios)
            np.divide(
                np.bincount(lengths_to_run_ids(counts), ratios, len(counts)),
                counts,
                out=means[text_slice],
                where=counts > 0,
            )
        return means


class StoredLogRatios(NamedTuple):
    """Log ratios stored as DataFrames of ``key`` and ``ratio``, for models of any size."""

    bigrams: DataFrame
    leftovers: DataFrame
    words: DataFrame
    other_words: float

    def sent(self) -> BroadcastLogRatios:
        tables = (
            table.toArrow().sort_by("key")
            for table in (self.bigrams, self.leftovers, self.words)
        )
        return BroadcastLogRatios(
            *(
                LogRatios(*(values.to_numpy() for values in table.columns))
                for table in tables
            ),
            self.other_words,
        )

    def with_result(
        self, rows: DataFrame, text: Column, result_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Join-based ``BroadcastLogRatios.with_result``. Duplicate texts scale all counts equally, preserving the mean."""
        join_keys = {"digest": F.xxhash64(text), "size": F.octet_length(text)}
        texts_df = rows.select(*join_keys.values(), text).toDF(*join_keys, "text")
        counts_df = texts_df.mapInArrow(
            _count_bigrams, "digest long, size int, bigram long, n long"
        )
        for name, table, key_expr in (
            ("own", self.bigrams, "bigram"),
            ("leftover", self.leftovers, "shiftrightunsigned(bigram, 32)"),
            ("unigram", self.words, f"bigram & {0xFFFFFFFF}"),
        ):
            counts_df = lookup(
                counts_df.withColumn("key", F.expr(key_expr)),
                table.toDF("key", name),
                ["key"],
            ).drop("key")
        backoff_ratio = F.coalesce("leftover", F.lit(0.0)) + F.coalesce(
            "unigram", F.lit(self.other_words)
        )
        mean = F.sum(F.col("n") * F.coalesce("own", backoff_ratio)) / F.sum("n")
        means_df = stored(counts_df.groupBy(*join_keys).agg(mean.alias("ratio")))
        return with_lookup_fields(
            rows, means_df, join_keys, lambda match: result_fn(match["ratio"])
        )


class ToxicityModel(NamedTuple):
    """The two language models, represented as log ratios so that their common factors cancel."""

    ratios: BroadcastLogRatios | StoredLogRatios = BroadcastLogRatios()
    calibration: Calibration = Calibration(0.0, 0.0)


def with_labels(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Inner join documents to their ``toxic`` label, taking the maximum if an id has several."""
    labels_df = (
        labels.groupBy(column(id_column)).agg(F.max("toxic").alias("toxic")).dropna()
    )
    labels_df, metrics = run_with_metrics(stored, labels_df, labels=F.count("*"))
    return lookup(
        documents.drop("toxic"),
        broadcast_if_small(labels_df, metrics["labels"]),
        [id_column],
        "inner",
    )


def fit(
    labelled_df: DataFrame, text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Fit the model on all rows with a non-null label. Duplicate rows have a negligible effect.

    There is no limit on the number of discriminative words and bigrams that keep class counts. If either class has no
    text, every score is approximately the fraction of toxic labels, or 0 if there are none.
    """
    use_small_batches(labelled_df.sparkSession)
    label = column(label_column).cast("boolean")
    train_df = (
        labelled_df.where(label.isNotNull())
        .select(text_or_empty(text_column), label)
        .toDF("text", "label")
    )
    schema = "context long, word long, toxic long, ordinary long"
    partial_counts_df = Buckets(train_df).exchange(
        _emit_partial_counts, gather=_aggregate_bucket, schema=schema
    )
    counts_df = partial_counts_df.groupBy("context", "word").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )
    type_counts = {
        name: F.sum(F.when(F.isnull("context"), F.col(name))) for name in CLASSES
    }
    counts_df, type_counts = run_with_metrics(stored, counts_df, **type_counts)
    log_ratios = (
        _estimate_log_ratios(counts_df, type_counts)
        if all(type_counts.values())
        else BroadcastLogRatios()
    )

    scored_df = log_ratios.with_result(
        train_df, F.col("text"), lambda ratio: F.struct(ratio.alias("ratio"))
    )
    clipped = F.least(F.greatest("ratio", F.lit(-RATIO_BOUND)), F.lit(RATIO_BOUND))
    rounded = F.rint(clipped * 10**RATIO_DECIMALS) / 10**RATIO_DECIMALS
    scored_df = scored_df.where("ratio IS NOT NULL").select(
        rounded.alias("ratio"), "label", F.xxhash64("text")
    )
    histogram = scored_df.distinct().groupBy("ratio", "label").count().toArrow()
    ratios, labels, bin_counts = (values.to_numpy() for values in histogram.columns)
    if not labels.any():
        return ToxicityModel(calibration=Calibration(0.0, -math.inf))
    return ToxicityModel(log_ratios, calibrate(ratios, labels, bin_counts))


def score(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``log_ratio``, the per-word mean over the full text, and ``score``, which ranges from 0 to 1.

    Both are 0 for a text that is null or has no terms. Duplicate rows get the same score. All words are weighted
    equally, so a short toxic passage is diluted in a long text. An empty input returns no rows.
    """
    calibration = model.calibration

    def compute_scores(means: pa.Array) -> pa.Array:
        ratios = means.to_numpy(zero_copy_only=False)
        probabilities = np.where(
            np.isnan(ratios), 0.0, calibration.probability(np.nan_to_num(ratios))
        )
        return pa.StructArray.from_arrays(
            [np.nan_to_num(ratios), probabilities], ["log_ratio", "score"]
        )

    use_small_batches(documents.sparkSession)
    score_udf = F.arrow_udf(compute_scores, "log_ratio double, score double")
    return model.ratios.with_result(documents, text_or_empty(text_column), score_udf)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return hashes of each word's two preceding terms (zero-padded) and of the word, plus word counts per text."""
    tokens = terms(texts)
    lower_vocab = pc.utf8_lower(tokens.vocabulary)
    offsets = lengths_to_offsets(tokens.counts)
    vocab_hashes = np.column_stack(
        [
            hash_vocabulary(lower_vocab),
            hash_vocabulary(pc.utf8_slice_codeunits(lower_vocab, 0, STEM_LETTERS)),
        ]
    )
    token_hashes = (
        (vocab_hashes >> np.uint64(32)).astype(np.int64).take(tokens.codes, axis=0)
    )
    words_per_term = 1 + (token_hashes[:, 0] != token_hashes[:, 1])

    def lag_within_text(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[:-1][tokens.counts > 0]] = 0
        return shifted

    contexts = lag_within_text(token_hashes[:, 0])
    words = token_hashes.ravel()[(np.arange(2) < words_per_term[:, None]).ravel()]
    prev_contexts = lag_within_text(contexts)
    counts = np.diff(lengths_to_offsets(words_per_term)[offsets])
    return (
        np.repeat(prev_contexts, words_per_term),
        np.repeat(contexts, words_per_term),
        words,
        counts,
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct ``bigram`` in each text, with its count ``n`` and the input row's other columns."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            _, contexts, words, counts = _extract_trigrams(batch["text"][text_slice])
            row_indices = lengths_to_run_ids(counts)
            bigrams = contexts << 32 | words
            bigrams = bigrams[np.lexsort((bigrams, row_indices))]
            starts, lengths = find_runs(row_indices, bigrams)
            rows = batch[text_slice].drop_columns("text").take(row_indices[starts])
            yield rows.append_column("bigram", pa.array(bigrams[starts])).append_column(
                "n", pa.array(lengths)
            )


def _reduce_by_key(
    keys: np.ndarray, counts: np.ndarray, sketches: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the distinct keys, followed by each class's summed counts and, if given, its merged sketches."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    merged_sketches = (
        []
        if sketches is None
        else np.bitwise_or.reduceat(sketches.take(order, axis=1), starts, axis=1)
    )
    return [
        keys[order[starts]],
        *np.add.reduceat(counts.take(order, axis=1), starts, axis=1, dtype=np.int64),
        *merged_sketches,
    ]


def _emit_partial_counts(share: KeyShard, batch: pa.RecordBatch) -> KeyedBatches:
    """Yield per-class counts and sketches for the bigrams in one key shard, pre-aggregated before the shuffle."""
    for text_slice in iter_text_slices(batch["text"]):
        prev_contexts, contexts, words, counts = _extract_trigrams(
            batch["text"][text_slice]
        )
        is_toxic = np.repeat(np.asarray(batch["label"][text_slice]), counts)
        one_hot_labels = np.stack([is_toxic, ~is_toxic]).astype(np.uint32)
        columns = _reduce_by_key(
            contexts << 32 | words,
            one_hot_labels,
            one_hot_labels << (prev_contexts % SKETCH_BITS).astype(np.uint32),
        )
        in_shard = share.holds(columns[0])
        yield columns[0][in_shard], pa.record_batch(
            columns, names=["bigram", *CLASSES, *SKETCHES]
        ).filter(in_shard)


def _aggregate_bucket(records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's bigram counts, partial context totals and partial word continuation counts.

    Sketch cardinality is estimated by linear counting (Whang et al., 1990). A bigram with a count of 1 contributes
    only to the two totals, since a single occurrence is never discriminative.
    """
    partial_counts = (
        np.stack([records[name].to_numpy() for name in names])
        for names in (CLASSES, SKETCHES)
    )
    bigrams, *columns = _reduce_by_key(records["bigram"].to_numpy(), *partial_counts)
    cardinality_estimates = np.append(
        -SKETCH_BITS * np.log1p(-np.arange(SKETCH_BITS) / SKETCH_BITS), np.inf
    ).round()
    counts = np.minimum(
        columns[:2], cardinality_estimates[np.bitwise_count(columns[2:])]
    ).astype(np.int64)

    contexts = bigrams >> 32 & 0xFFFFFFFF
    words = bigrams & 0xFFFFFFFF
    names = ["context", "word", *CLASSES]
    yield pa.record_batch([contexts, words, *counts], names=names).filter(
        counts.sum(axis=0) > 1
    )
    keys, *totals = _reduce_by_key(contexts, counts)
    yield pa.record_batch([keys, pa.nulls(len(keys), pa.int64()), *totals], names=names)
    keys, *totals = _reduce_by_key(words, counts > 0)
    yield pa.record_batch([pa.nulls(len(keys), pa.int64()), keys, *totals], names=names)


def _estimate_log_ratios(
    counts_df: DataFrame, type_counts: dict[str, int]
) -> BroadcastLogRatios | StoredLogRatios:
    """Estimate the log ratios of the two models from n-gram counts and each class's number of bigram types."""
    # Bayesian information criterion (BIC) penalty for one additional parameter.
    bic_penalty = math.log(sum(type_counts.values()))

    def filter_discriminative(
        rows: DataFrame, expected: dict[str, Column]
    ) -> DataFrame:
        return rows.where(_g_statistic(expected) > bic_penalty)

    continuations_df = counts_df.where("context IS NULL")
    discriminative_stats = {name: F.sum(name) for name in CLASSES} | {
        f"n_{name}": F.count_if(F.col(name) > 0) for name in CLASSES
    }
    words_df, discriminative_stats = run_with_metrics(
        stored,
        filter_discriminative(
            continuations_df, {name: F.lit(type_counts[name]) for name in CLASSES}
        ),
        **discriminative_stats,
    )
    discriminative_stats = {
        name: value or 0 for name, value in discriminative_stats.items()
    }
    continuations_df = continuations_df.join(
        words_df.selectExpr("word", "true AS is_telling"), "word", "left"
    )
    unigrams_df = continuations_df.select(
        "word",
        "is_telling",
        *(
            _continuation_probability(name, type_counts, discriminative_stats).alias(
                f"p_{name}"
            )
            for name in CLASSES
        ),
    )

    contexts_df = counts_df.where("word IS NULL").select(
        "context", *(F.col(name).alias(f"n_{name}") for name in CLASSES)
    )
    bigrams_df = lookup(
        lookup(counts_df.dropna(), contexts_df, ["context"]), unigrams_df, ["word"]
    )
    expected = {name: F.col(f"n_{name}") * F.col(f"p_{name}") for name in CLASSES}
    bigrams_df = filter_discriminative(
        bigrams_df.where("n_toxic > 0 AND n_ordinary > 0"), expected
    )
    discounted_probs = {
        name: F.greatest(F.col(name) - DISCOUNT, F.lit(0)) / F.col(f"n_{name}")
        for name in CLASSES
    }
    bigrams_df = stored(bigrams_df.withColumns(discounted_probs))
    backoff_df = bigrams_df.groupBy("context").agg(
        *((1 - F.sum(name)).alias(f"left_{name}") for name in CLASSES)
    )

    interpolated_ratio = (
        "(toxic + left_toxic * p_toxic) / (ordinary + left_ordinary * p_ordinary)"
    )
    tables, row_counts = zip(
        _store_log_ratios(
            lookup(bigrams_df, backoff_df, ["context"]),
            "shiftleft(context, 32) | word",
            interpolated_ratio,
        ),
        _store_log_ratios(backoff_df, "context", "left_toxic / left_ordinary"),
        _store_log_ratios(
            unigrams_df.where("is_telling"), "word", "p_toxic / p_ordinary"
        ),
    )
    neutral_log_ratio = math.log(
        _neutral_mass("toxic", type_counts, discriminative_stats)
        / _neutral_mass("ordinary", type_counts, discriminative_stats)
    )
    ratios = StoredLogRatios(*tables, neutral_log_ratio)
    return ratios.sent() if sum(row_counts) <= SENT_UP_TO else ratios


def _store_log_ratios(rows: DataFrame, key: str, ratio: str) -> tuple[DataFrame, int]:
    """Materialize a table of log ratios and return it with its row count."""
    ratios_df, metrics = run_with_metrics(
        stored,
        rows.selectExpr(f"{key} AS key", f"ln({ratio}) AS ratio"),
        size=F.count("*"),
    )
    return ratios_df, metrics["size"] or 0


def _g_statistic(expected: dict[str, Column]) -> Column:
    """Compute the G statistic of a row's class counts against the nearest split within ``MIN_CONTRAST`` of expected."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    odds = F.try_divide(*expected.values())
    observed_rate = toxic / (toxic + ordinary)
    clipped_rate = F.least(
        F.greatest(observed_rate, odds / (odds + MIN_CONTRAST)),
        odds / (odds + 1 / MIN_CONTRAST),
    )
    summands = (
        toxic * F.log(observed_rate / clipped_rate),
        ordinary * F.log(F.try_divide(1 - observed_rate, 1 - clipped_rate)),
    )
    return 2 * sum(F.coalesce(summand, F.lit(0.0)) for summand in summands)


def _neutral_mass(
    class_name: str, type_counts: dict[str, int], discriminative_stats: dict[str, int]
) -> float:
    """Return the probability mass that a class assigns to non-discriminative words, with add-one smoothing."""
    return (type_counts[class_name] - discriminative_stats[class_name] + 1) / (
        type_counts[class_name] + 2
    )


def _continuation_probability(
    class_name: str, type_counts: dict[str, int], discriminative_stats: dict[str, int]
) -> Column:
    """Compute a word's continuation probability in one class.

    The mass discounted from discriminative words is redistributed among them, and the neutral mass among the other
    words, both in proportion to the pooled counts of the two classes.
    """
    pooled_count = F.col("toxic") + F.col("ordinary")
    discriminative_total = (
        discriminative_stats["toxic"] + discriminative_stats["ordinary"]
    )
    backoff_weight = (DISCOUNT * discriminative_stats[f"n_{class_name}"] + 1) / max(
        discriminative_total, 1
    )
    discriminative_prob = (
        F.greatest(F.col(class_name) - DISCOUNT, F.lit(0))
        + backoff_weight * pooled_count
    ) / (type_counts[class_name] + 2)
    neutral_prob = (
        _neutral_mass(class_name, type_counts, discriminative_stats)
        * pooled_count
        / (sum(type_counts.values()) - discriminative_total + 1)
    )
    return F.when(F.col("is_telling"), discriminative_prob).otherwise(neutral_prob)

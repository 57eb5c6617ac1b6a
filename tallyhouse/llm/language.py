"""Identify a document's languages and their proportions using a mixture model.

Each language is modelled as a distribution over the byte n-grams of words, giving each word a likelihood per language.
Each word in a document is assumed to come from one language. Expectation-maximisation (EM) estimates the mixture
proportions, and an additional language is accepted only if it improves the log-likelihood by more than a penalty
(based on Lui et al., "Automatic detection and language identification of multilingual documents", 2014).
"""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_byte_buffer,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_slices,
    hash_windows,
)
from tallyhouse.llm.frames import text_or_empty, use_small_batches, with_struct_fields
from tallyhouse.llm.tokens import Tokens, terms

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang:string,proportion:double>>"

# Limit the number of n-gram hash buckets to keep the model within 64 MB, since it is sent to every task.
MAX_CELLS_PER_LANGUAGE = 1 << 18
MAX_CELLS = 1 << 24

# Interpolation weight of the mean distribution across languages, so an unseen n-gram never rules out a language.
SMOOTHING = 0.01

# Cap on a word's log-likelihood ratio between any two languages, since names and loanwords are weak evidence.
MAX_WORD_EVIDENCE = 8.0

EM_STEPS = 10


class LanguageModel(NamedTuple):
    """Log probabilities of the n-gram hash buckets, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit(
    documents: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Fit an n-gram model on the full text of all rows with a non-null language. Rows are not deduplicated."""
    use_small_batches(documents.sparkSession)
    examples = documents.select(
        text_or_empty(text_column), column(lang_column).cast("string")
    ).toDF("text", "lang")
    examples = examples.dropna()
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.empty((0, 1), np.float32))
    width = min(MAX_CELLS_PER_LANGUAGE, MAX_CELLS // len(languages))
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, languages, width), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages), width))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = probabilities.mean(axis=0) + SMOOTHING / width
    return LanguageModel(
        languages,
        np.log((1 - SMOOTHING) * probabilities + SMOOTHING * background).astype(
            np.float32
        ),
    )


def identify(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, replacing any existing columns with those names.

    ``languages`` lists the detected languages and their word proportions in descending order. Each language after the
    first is penalised by ``penalty`` plus half the log of the word count. ``lang_pred`` is the top language. ``score``
    is its proportion for multilingual text, and otherwise its posterior probability among the single languages.

    Ties are broken by language name. Null text and text without letters get ``und`` with a score of 0, as does all
    text if the model has no languages. Duplicate rows get the same prediction, long texts are not truncated, and
    empty input returns no rows.
    """

    def predict_languages(texts: pa.Array) -> pa.Array:
        slice_bytes = min(SLICE_BYTES, 4 * SLICE_BYTES // max(len(model.languages), 1))
        return pa.concat_arrays(
            [
                _identify_batch(texts[text_slice], model, penalty)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    use_small_batches(documents.sparkSession)
    return with_struct_fields(
        documents,
        F.arrow_udf(predict_languages, RESULT_SCHEMA)(text_or_empty(text_column)),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Run ``identify`` and keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all languages in the model.
    """
    is_wanted = F.col("lang_pred").isin(
        *(model.languages if wanted is None else wanted)
    )
    return identify(documents, model, text_column=text_column).where(
        is_wanted & (F.col("score") >= min_score)
    )


def _words(texts: pa.Array) -> Tokens:
    """Tokenise texts into lowercase alphabetic words."""
    tokens = terms(texts)
    lowercased = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    tokens = Tokens(
        lowercased.dictionary,
        lowercased.indices.to_numpy()[tokens.codes],
        tokens.counts,
    )
    return tokens.only(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1))
    )


def _iter_ngrams(
    vocabulary: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' vocabulary indices and hash buckets for each order. Words are space-padded on both sides."""
    space = pa.scalar(" ", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    for order in NGRAM_ORDERS:
        counts = np.maximum(np.diff(offsets) - order + 1, 0)
        buckets = hash_windows(data, order)[
            concat_ranges(offsets[:-1], counts)
        ] % np.uint64(width)
        yield lengths_to_run_ids(counts), buckets.astype(np.int64)


def _count_ngrams(
    languages: Sequence[str], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * width, np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts = counts.reshape(-1, width)[
                languages.index(language.as_py())
            ]
            for text_slice in iter_text_slices(texts):
                words = _words(texts[text_slice])
                frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_indices, buckets in _iter_ngrams(words.vocabulary, width):
                    np.add.at(language_counts, buckets, frequencies[word_indices])
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_word_log_likelihoods(
    vocabulary: pa.Array, model: LanguageModel
) -> np.ndarray:
    """Compute each word's log-likelihood per language, relative to its maximum across languages.

    N-grams of different orders overlap, so the orders are averaged.
    """
    totals = np.zeros((len(model.languages), len(vocabulary)), np.float32)
    for word_indices, buckets in _iter_ngrams(
        vocabulary, model.log_probabilities.shape[1]
    ):
        for total, log_probs in zip(totals, model.log_probabilities):
            total += np.bincount(
                word_indices, log_probs[buckets], len(vocabulary)
            ) / len(NGRAM_ORDERS)
    return np.maximum(totals - totals.max(axis=0), -MAX_WORD_EVIDENCE)


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents at once and return their language proportions and log-likelihoods.

    Both matrices have one row per language. ``likelihoods`` has one column per word and ``initial_weights`` has one
    per document. A language with an initial weight of 0 is excluded from that document's mixture.
    """
    proportions = initial_weights / initial_weights.sum(axis=0)
    doc_starts = lengths_to_offsets(word_counts)[:-1]
    for _ in range(EM_STEPS):
        joint = np.repeat(proportions.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        proportions = np.add.reduceat(joint, doc_starts, axis=1) / word_counts
    return proportions / proportions.sum(axis=0), np.add.reduceat(
        np.log(marginals), doc_starts, dtype=np.float64
    )


def _select_best_mixtures(
    word_logliks: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's language set by penalised log-likelihood and return its proportions and score.

    The candidates are the best single language, then the top two, top three and so on from the full mixture. The full
    mixture's likelihood is an upper bound for every subset, which lets most documents skip the search.
    """
    monolingual_logliks = np.add.reduceat(
        word_logliks, lengths_to_offsets(word_counts)[:-1], axis=1, dtype=np.float64
    )
    best_objective = monolingual_logliks.max(axis=0)
    best_proportions = np.eye(len(monolingual_logliks))[
        :, monolingual_logliks.argmax(axis=0)
    ]
    scores = 1 / np.exp(monolingual_logliks - best_objective).sum(axis=0)

    likelihoods = np.exp(word_logliks)
    language_penalty = penalty + np.log(word_counts) / 2
    full_mixture, upper_bound = _run_em(
        likelihoods, word_counts, np.ones_like(monolingual_logliks)
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, len(monolingual_logliks)):
        can_improve = upper_bound - n_extra * language_penalty > best_objective
        if not can_improve.any():
            break
        initial_weights = (full_mixture * (ranks <= n_extra))[:, can_improve]
        proportions, objective = _run_em(
            likelihoods[:, np.repeat(can_improve, word_counts)],
            word_counts[can_improve],
            initial_weights,
        )
        objective -= n_extra * language_penalty[can_improve]
        is_better = objective > best_objective[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_better]
        (
            best_objective[improved_docs],
            best_proportions[:, improved_docs],
            scores[improved_docs],
        ) = (
            objective[is_better],
            proportions[:, is_better],
            proportions.max(axis=0)[is_better],
        )
    return best_proportions, scores


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = _words(texts)
    # The last row represents UNDETERMINED, which is predicted when all other proportions are 0.
    proportions = np.zeros((len(model.languages) + 1, len(texts)))
    scores = np.zeros(len(texts))
    has_words = words.counts > 0
    if model.languages and has_words.any():
        word_logliks = _compute_word_log_likelihoods(words.vocabulary, model).take(
            words.codes, axis=1
        )
        proportions[:-1, has_words], scores[has_words] = _select_best_mixtures(
            word_logliks, words.counts[has_words], penalty
        )

    labels = pa.array([*model.languages, UNDETERMINED])
    predicted_indices = np.where(
        scores > 0, proportions.argmax(axis=0), len(model.languages)
    )
    order = np.argsort(-proportions.T, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions.T, order, axis=1)
    is_detected = sorted_proportions > 0
    language_structs = pa.StructArray.from_arrays(
        [labels.take(order[is_detected]), sorted_proportions[is_detected]],
        ["lang", "proportion"],
    )
    fields = [
        labels.take(predicted_indices),
        scores,
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_detected.sum(axis=1)), language_structs
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "languages"])

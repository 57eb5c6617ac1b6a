"""Train the PII span classifier and apply it in a single scan, without a shuffle."""

import uuid
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.calibration import Calibration, calibrate
from tallyhouse.llm.expressions import (
    complement_spans,
    let,
    prefix_scan,
    string_array_literal,
    extract_substrings,
)
from tallyhouse.llm.frames import text_or_empty, with_struct_fields
from tallyhouse.llm.pii import boosting
from tallyhouse.llm.pii.patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CANDIDATE_PATTERNS,
    PII_TYPES,
    features,
    find_matches,
)

# One in this many labelled texts is held out of training, for calibration and threshold selection.
CALIBRATION_FOLDS = 4

UNREACHABLE_THRESHOLD = 2.0


class SpanModel(NamedTuple):
    """Boosted trees, their calibration, and the minimum probability for redaction for each of ``PII_TYPES``."""

    trees: list[boosting.Tree]
    calibration: Calibration
    thresholds: tuple[float, ...]


def fit(
    labelled_df: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> SpanModel:
    """Train on rows of ``text`` and its PII ``spans``, structs with ``start`` and ``end`` offsets in code points.

    A candidate is positive if it exactly matches a labelled span. At most ``max_candidates`` distinct candidates,
    sampled by hash, are collected to the driver. Each PII type gets the lowest threshold of at least 0.5 that reaches
    ``precision`` on the calibration set. If none does, for example because there are no examples, candidates of that
    type are never redacted. Null texts and spans are treated as empty.
    """
    text = text_or_empty("text")
    is_calibration = F.pmod(F.xxhash64(text), F.lit(CALIBRATION_FOLDS)) == 0
    candidates_df = labelled_df.select(
        "spans",
        is_calibration.alias("calibrates"),
        F.explode(find_matches(text, CANDIDATE_PATTERNS)).alias("one"),
    )
    is_positive = F.expr(
        "coalesce(exists(spans, span -> span.start = one.start AND span.end = one.end), false)"
    )
    examples_df = candidates_df.groupBy(
        features(F.col("one")).alias("features"),
        is_positive.alias("right"),
        "calibrates",
    ).count()
    rows = (
        examples_df.orderBy(F.xxhash64("features", "right", "calibrates"))
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        return SpanModel(
            [0.0], Calibration(0.0, 0.0), (UNREACHABLE_THRESHOLD,) * len(PII_TYPES)
        )

    inputs, labels, held_out, counts = map(np.array, zip(*rows))
    trees = boosting.fit_boosted_trees(
        inputs[~held_out], labels[~held_out], counts[~held_out]
    )
    inputs, labels, counts = inputs[held_out], labels[held_out], counts[held_out]
    margins = boosting.predict_margins(trees, inputs)
    calibration = calibrate(margins, labels, counts)
    probs = calibration.probability(margins)
    kind_masks = (inputs[:, 0] == kind for kind in range(len(PII_TYPES)))
    return SpanModel(
        trees,
        calibration,
        tuple(
            _find_precision_threshold(probs, labels, counts * mask, precision)
            for mask in kind_masks
        ),
    )


def redact(
    documents_df: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text to each row, replacing any columns with those names.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``. It is ``certain``
    if it matches a high-confidence pattern: an e-mail address, an IPv4 address, a card number with a valid check digit
    or an international phone number. These are always included. The model adds candidates that meet their type's
    threshold and are not contained in another span. Spans are ordered by start and kind, and each is replaced with a
    placeholder for its kind, such as ``[PHONE]``.

    Null text is treated as empty. All rows are returned, and duplicate rows get the same result. Texts are never
    truncated, and empty input returns no rows.
    """
    text = text_or_empty(text_column)
    temp_column = f"_{uuid.uuid4().hex}"
    candidates = F.transform(
        find_matches(text, CANDIDATE_PATTERNS),
        lambda match: match.withField("features", features(match)),
    )
    margin = boosting.margin_sql(model.trees, "one.features")
    logit = (
        f"{model.calibration.slope!r}D * ({margin}) + {model.calibration.intercept!r}D"
    )
    fields = f"one.start, one.kind, one.end, 1 / (1 + exp(-({logit}))) AS probability, false AS certain"
    scored = F.expr(f"transform({temp_column}, one -> struct({fields}))")
    selected = F.filter(
        scored,
        lambda span: span["probability"] >= F.lit(list(model.thresholds))[span["kind"]],
    )

    def to_certain_span(match: Column) -> Column:
        span_fields = (match[field].alias(field) for field in ("start", "kind", "end"))
        return F.struct(
            *span_fields, F.lit(1.0).alias("probability"), F.lit(True).alias("certain")
        )

    spans = F.concat(
        F.transform(find_matches(text, HIGH_CONFIDENCE_PATTERNS), to_certain_span),
        selected,
    )
    result = let(
        _sort_spans(spans), lambda sorted_spans: _resolve_and_redact(text, sorted_spans)
    )
    return with_struct_fields(
        documents_df.withColumn(temp_column, candidates), result
    ).drop(temp_column)


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50).tolist():
        selected_counts = counts * (probs >= threshold)
        if (
            selected_counts.any()
            and selected_counts[labels].sum() >= precision * selected_counts.sum()
        ):
            return threshold
    return UNREACHABLE_THRESHOLD


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, breaking ties by longest span and then highest confidence."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _resolve_and_redact(text: Column, sorted_spans: Column) -> Column:
    """Return the resolved spans and redacted text. A span is nested if an earlier span ends at or after its end."""
    kinds = string_array_literal(PII_TYPES)
    placeholders = string_array_literal(f"[{kind.upper()}]" for kind in PII_TYPES)

    def resolve_overlaps(prev_max_ends: Column) -> Column:
        output_spans = F.sort_array(
            F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > prev_max_ends[i]),
            )
        )
        clipped_spans = F.transform(
            sorted_spans,
            lambda span, i: span.withField(
                "start", F.greatest(span["start"], prev_max_ends[i])
            ),
        )
        return F.struct(
            F.transform(
                output_spans, lambda span: span.withField("kind", kinds[span["kind"]])
            ).alias("spans"),
            let(
                F.filter(clipped_spans, lambda span: span["end"] > span["start"]),
                replace_spans,
            ).alias("redacted"),
        )

    def replace_spans(disjoint_spans: Column) -> Column:
        segments = extract_substrings(
            text, complement_spans(disjoint_spans, F.length(text))
        )
        pieces = F.zip_with(
            segments,
            disjoint_spans,
            lambda segment, span: F.concat_ws("", segment, placeholders[span["kind"]]),
        )
        return F.when(F.size(disjoint_spans) == 0, text).otherwise(
            F.concat_ws("", pieces)
        )

    return let(prefix_scan(sorted_spans["end"], F.greatest), resolve_overlaps)

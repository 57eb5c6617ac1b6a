"""Quarantine invalid rows with their rejection reasons, so that they neither fail a load nor reach silver."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.bronze import BATCH_ID
from tallyhouse.operators import quality
from tallyhouse.operators.quality import Rules
from tallyhouse.session import observe_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The valid and rejected rows of a batch, their counts, and the failure count per rule."""

    valid: DataFrame
    rejected: DataFrame
    n_valid: int
    n_rejected: int
    n_failed: dict[str, int]


def enforce_rules(
    lake: Lake,
    name: str,
    df: DataFrame,
    rules: Rules,
    batch: Batch,
    load_fn: Callable[[DataFrame], object] | None = None,
) -> ValidationResult:
    """Pass valid rows to ``load_fn`` and append rejected rows, with all columns, to the quarantine table ``name``.

    Metrics are collected on the first action in ``load_fn``, which must read every row. A clean batch is therefore
    scanned once and writes nothing to quarantine; a batch with rejected rows is scanned twice.
    """
    quality.require_row_conditions(df, rules)
    metrics = observe_metrics(
        lambda observed_df: load_fn
        and load_fn(observed_df.where(quality.passes(rules))),
        df,
        **quality.build_quality_metrics(rules)
    )
    n_valid = metrics["n_rows"] - metrics["n_rejected"]
    n_rejected = metrics["n_rejected"]
    logger.info(
        "%s, batch %s: %d valid, %d rejected", name, batch.id, n_valid, n_rejected
    )

    valid_df, rejected_df = quality.split(df, rules)
    rejected_df = rejected_df.withColumn(BATCH_ID, F.lit(batch.id))
    if n_rejected:
        table = lake.quarantine(name)
        table.append(rejected_df, batch.id)
        rejected_df = table.written_by(batch.id)
    return ValidationResult(
        valid_df,
        rejected_df,
        n_valid,
        n_rejected,
        dict(zip(rules, metrics["n_failed"], strict=True)),
    )


def store_valid_and_quarantined(
    lake: Lake, name: str, df: DataFrame, rules: Rules, batch: Batch
) -> ValidationResult:
    """Quarantine invalid rows and append valid rows unchanged to the table ``valid/<name>``."""
    return enforce_rules(
        lake,
        name,
        df,
        rules,
        batch,
        lambda valid_df: lake.table("valid", name).append(valid_df, batch.id),
    )

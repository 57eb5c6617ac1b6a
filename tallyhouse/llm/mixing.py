"""Sample a weighted mixture of sources to fill a token budget, using only Spark expressions.

Sources are the leaves of a hierarchy, such as domain > language > source. Starting at the root, each node allocates
its tokens to its children by weight. A child that cannot fill its allocation is capped at its capacity and the
shortfall is redistributed to its siblings, so it propagates upwards only when all siblings are exhausted.

Each leaf is a sequence of epochs, each a different seeded shuffle of its documents, and contributes the prefix of that
sequence that fills its quota. Cumulative token offsets are computed over slices of the shuffled order, so no task has
to sort an entire leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.frames import select_rows_by_key, stored
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import run_with_metrics, get_shuffle_partitions

MAX_SLICE_ROWS = 100_000


@dataclass(frozen=True)
class MixtureLevel:
    """A stratification column and the relative weights of its values. Unlisted values and nulls use ``default``."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights are finite and not negative.")

    def weight_of(self, value: Column) -> Column:
        map_args = [
            F.lit(item)
            for name, weight in self.weights.items()
            for item in (name, float(weight))
        ]
        configured_weight = (
            F.try_element_at(F.create_map(*map_args), value.cast("string"))
            if map_args
            else F.lit(None)
        )
        return F.coalesce(configured_weight, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: levels from root to leaf, token budget (the corpus total by default), epoch limit and seed."""

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative."
            )

    @property
    def path(self) -> list[str]:
        """Internal column names for the levels, from root to leaf."""
        return [f"level_{depth}" for depth in range(len(self.levels))]


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, as a proxy when token counts are unavailable."""
    return F.regexp_count(text, F.lit(r"\S+"))


def sample_mixture(
    documents: DataFrame,
    config: MixtureConfig,
    token_count: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample documents by target weight, returning one row per document for each ``epoch`` in which it is sampled.

    Adds ``epoch``, ``token_offset`` (the position in the leaf's token sequence), ``n_tokens`` and ``tokens_taken``,
    replacing any existing columns with those names. Only a leaf's last document can have ``tokens_taken`` below
    ``n_tokens``. ``tokens_taken`` sums to the budget, or to the most that ``max_epochs`` allows. The sample is
    independent of row order and partitioning.

    Documents with a null or zero token count, or a weight of 0 at any level, are never sampled. Nulls in IDs and level
    columns are treated as ordinary values. Rows are deduplicated by ID, leaf and token count. A document longer than
    its leaf's quota is partially taken, rounding ties are broken by level value, and empty input returns no rows.
    """
    level_columns = config.path
    level_values = [
        column(level.column).alias(name)
        for level, name in zip(config.levels, level_columns)
    ]
    key = F.struct(
        *level_values,
        column(id_column).alias("id"),
        token_count.cast("long").alias("n_tokens"),
    )
    distinct_docs = (
        stored(documents.select(key.alias("key")).distinct())
        .select("key", "key.*")
        .where("n_tokens > 0")
    )
    leaves = distinct_docs.groupBy(*level_columns).agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_documents")
    )
    leaves, metrics = run_with_metrics(
        stored,
        leaves,
        leaves=F.count("*"),
        tokens=F.sum("supply"),
        units=F.sum("n_documents"),
    )

    budget = (metrics["tokens"] or 0) if config.budget is None else config.budget
    quotas = stored(
        lookup(
            compute_token_quotas(leaves, config, budget), leaves, level_columns
        ).where("quota > 0")
    )
    slice_rows = min(
        (metrics["units"] or 0) // (4 * get_shuffle_partitions(documents.sparkSession))
        + 1,
        MAX_SLICE_ROWS,
    )
    candidates = lookup(
        distinct_docs,
        broadcast_if_small(quotas, metrics["leaves"]),
        level_columns,
        "inner",
    )
    return select_rows_by_key(
        documents, key, stored(_select_within_quota(candidates, config, slice_rows))
    )


def compute_token_quotas(
    leaves: DataFrame, config: MixtureConfig, budget: int
) -> DataFrame:
    """Compute the token ``quota`` for each leaf with a positive weight.

    ``leaves`` must have the ``config.path`` columns and ``supply``, the number of tokens available per epoch.
    """
    level_columns = config.path
    weights = [
        level.weight_of(F.col(name))
        for level, name in zip(config.levels, level_columns)
    ]
    for weight in weights:
        leaves = leaves.where(weight > 0)
    quotas = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(*level_columns[: depth + 1]).agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes = lookup(
                nodes,
                quotas.withColumnRenamed("quota", "budget"),
                level_columns[:depth],
            )
        quotas = _allocate_budget(
            nodes.withColumn("weight", weight),
            level_columns[:depth],
            level_columns[depth],
        )
    return quotas


def _allocate_budget(
    nodes: DataFrame, parent_columns: list[str], child_column: str
) -> DataFrame:
    """Allocate each parent's ``budget`` to its children by ``weight``, capping each child at its ``capacity``.

    Uses water-filling: children saturate in order of capacity per unit weight. For each child, assuming all earlier
    ones are saturated gives a rate of tokens per unit weight for the rest, and the maximum of these is the actual
    rate. Fractional allocations are rounded with the largest remainder method.
    """
    parent_window = Window.partitionBy(*parent_columns, "budget")
    ascending_window = parent_window.orderBy(
        F.col("capacity") / F.col("weight"), child_column
    )
    descending_window = parent_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(child_column)
    )
    preceding_capacity = F.sum("capacity").over(ascending_window) - F.col("capacity")
    nodes = nodes.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity)
        / F.sum("weight").over(descending_window),
    )
    nodes = nodes.withColumn(
        "share",
        F.least("capacity", F.col("weight") * F.max("rate").over(parent_window)),
    )
    base_quota = F.floor("share")
    remainder_rank = F.row_number().over(
        parent_window.orderBy(
            base_quota >= F.col("capacity"),
            (F.col("share") - base_quota).desc(),
            child_column,
        )
    )
    rounds_up = remainder_rank <= F.col("budget") - F.sum(base_quota).over(
        parent_window
    )
    return nodes.select(
        *parent_columns,
        child_column,
        F.least("capacity", base_quota + rounds_up.cast("long")).alias("quota"),
    )


def _select_within_quota(
    candidates: DataFrame, config: MixtureConfig, slice_rows: int
) -> DataFrame:
    """Select documents whose token offset falls within their leaf's quota, across all epochs needed to fill it."""
    epoch_keys = [*config.path, "epoch"]
    epoch_docs = candidates.withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div supply)))")
    )
    epoch_docs = epoch_docs.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "epoch", "key")
    )
    epoch_docs = epoch_docs.withColumn(
        "slice",
        F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("n_documents") / slice_rows),
    )

    slice_totals = epoch_docs.groupBy(*epoch_keys, "slice").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*epoch_keys).orderBy("slice")
    ) - F.col("n_tokens")
    epoch_docs = lookup(
        epoch_docs,
        slice_totals.select(*epoch_keys, "slice", preceding_tokens.alias("earlier")),
        [*epoch_keys, "slice"],
    )
    slice_start = F.expr("epoch * supply + earlier")
    offset_in_slice = F.sum("n_tokens").over(
        Window.partitionBy(*epoch_keys, "slice").orderBy("draw", "key")
    ) - F.col("n_tokens")
    docs_with_offsets = epoch_docs.where(slice_start < F.col("quota")).withColumn(
        "token_offset", slice_start + offset_in_slice
    )
    tokens_taken_expr = "least(n_tokens, quota - token_offset) AS tokens_taken"
    return docs_with_offsets.where("token_offset < quota").selectExpr(
        "key", "epoch", "token_offset", "n_tokens", tokens_taken_expr
    )

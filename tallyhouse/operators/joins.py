"""Many-to-one joins that let adaptive query execution (AQE) split skewed keys.

Spark splits a skewed join partition only when both inputs come directly from a shuffle and
nothing downstream relies on the join's partitioning. A plain join to a per-key aggregate does not
qualify, because it reuses the aggregate's shuffle, so the skewed key ends up in one task. Null-safe
equality is partitioned differently from any grouping, so these joins always qualify.

The joins add no broadcast hint, so Spark broadcasts a side only if it is under the session's threshold.
Null keys match each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import to_sql_args, quoted
from tallyhouse.session import materialize, run_with_metrics

MAX_BROADCAST_ROWS = 200_000

# Each row is a single 64-bit hash, so this allows at most 8 MB of hashes.
MAX_BROADCAST_DIGESTS = 1_000_000


def broadcast_if_small(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is known to be small; larger ones are shuffled."""
    return F.broadcast(rows) if row_count_bound <= MAX_BROADCAST_ROWS else rows


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``rows`` with a null-safe join on ``keys``."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``other``, which must not have heavily duplicated keys."""
    return lookup(rows, other.select(*map(quoted, keys)), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``, which must not have heavily duplicated keys."""
    return lookup(rows, other.select(*map(quoted, keys)), keys, "left_anti")


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], n_other: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``other`` and definite non-matches.

    ``other`` must be materialized and have ``n_other`` rows. If it has too many keys to broadcast their hashes,
    every row is treated as a possible match.
    """
    cast_keys = (F.col(quoted(key)).try_cast(rows.schema[key].dataType) for key in keys)
    key_hashes = other.select(F.xxhash64(*cast_keys).alias("_digest"))
    if n_other > MAX_BROADCAST_DIGESTS:
        key_hashes, metrics = run_with_metrics(
            materialize, key_hashes.distinct(), keys=F.count("*")
        )
        if metrics["keys"] > MAX_BROADCAST_DIGESTS:
            return rows, rows.limit(0)
    join_condition = F.expr(f"xxhash64({to_sql_args(keys)}) = _digest")
    key_hashes = F.broadcast(key_hashes)
    return rows.join(key_hashes, join_condition, "left_semi"), rows.join(
        key_hashes, join_condition, "left_anti"
    )


def prefilter_by_key_hash(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing_df`` to the keys in ``incoming_df``. A rare hash collision also keeps all rows of another key.

    The distinct 64-bit hashes of the incoming keys are materialized first, so Spark knows their actual size. For a
    small batch it then broadcasts them and avoids shuffling the existing table. The exact matching step downstream
    must tolerate false positives.
    """
    if any(
        existing_df.schema[key].dataType != incoming_df.schema[key].dataType
        for key in keys
    ):
        raise TypeError(f"Both sides must have the same types for {', '.join(keys)}.")
    key_hash = f"xxhash64({to_sql_args(keys)})"
    incoming_hashes = materialize(
        incoming_df.selectExpr(f"{key_hash} AS _digest").distinct()
    )
    return existing_df.join(
        incoming_hashes, F.expr(f"{key_hash} = _digest"), "left_semi"
    )

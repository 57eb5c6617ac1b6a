"""Deduplicate rows by key.

Spark plans a filter on rank 1 as a window group limit on both sides of the shuffle. Each input partition
is therefore reduced to one row per key before shuffling, so a key with millions of duplicates costs no more
than any other, and only the columns used downstream are read and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import to_sql_args, quoted, struct_of
from tallyhouse.session import materialize

# Duplicate keys are tracked in a Bloom filter of at most 2**19 words (4 MB). Each key sets three bits in one 64-bit word.
WORD_BITS, MARKS = 19, 3


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls sort lowest, and null is treated as a regular key."""
    return _first_per_key(
        rows, keys, ", ".join(f"{quoted(name)} DESC" for name in order)
    )


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by ``order``, with the same null handling as ``latest``."""
    return _first_per_key(rows, keys, to_sql_args(order))


def only(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows, failing the job on a duplicate key. Use for sources with no ordering to deduplicate by."""
    unique_row = F.when(
        F.count("*") > 1, F.raise_error("A key occurs twice.")
    ).otherwise(F.first(struct_of(rows.columns)))
    return (
        rows.groupBy(*map(quoted, keys)).agg(unique_row.alias("_row")).select("_row.*")
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows with unique keys, which need no deduplication.

    The input is scanned three times, and only a short key hash is shuffled. All rows of a key go to the same output.
    The false positive rate grows with the number of duplicate keys, but there are no false negatives.
    """
    key_hash = f"shiftrightunsigned(xxhash64({to_sql_args(keys)}), {64 - WORD_BITS - 6 * MARKS})"

    def word_index_sql(hash_expr: str) -> str:
        return f"shiftright({hash_expr}, {6 * MARKS})"

    def bitmask_sql(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(MARKS)
        )

    duplicate_hashes = (
        rows.groupBy(F.expr(f"{key_hash} AS _digest")).count().where("count > 1")
    )
    bloom_filter = duplicate_hashes.groupBy(
        F.expr(f"{word_index_sql('_digest')} AS _word")
    ).agg(F.expr(f"bit_or({bitmask_sql('_digest')}) AS _marks"))
    bloom_filter = F.broadcast(materialize(bloom_filter))
    is_candidate = F.expr(
        f"{word_index_sql(key_hash)} = _word AND (({bitmask_sql(key_hash)}) & ~_marks) = 0"
    )
    return rows.join(bloom_filter, is_candidate, "left_semi"), rows.join(
        bloom_filter, is_candidate, "left_anti"
    )


def _first_per_key(rows: DataFrame, keys: Sequence[str], order_sql: str) -> DataFrame:
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {to_sql_args(keys)} ORDER BY {order_sql}) AS _rank",
    )
    return ranked_df.where("_rank = 1").drop("_rank")

"""Skew-resistant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task, and adaptive query execution cannot split it. This
module uses a small sample to detect keys that would overload a shuffle partition, and range-partitions
them into slices at the sampled sort values. The window runs per slice. Contributions from the key's
other slices come from one partial aggregate per slice, accumulated and joined back. Sampling only affects
load balancing: the result is always exact. If no key is skewed, this reduces to a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.search import with_position
from tallyhouse.session import checkpoint, run_with_metrics, get_shuffle_partitions

SAMPLES_PER_PARTITION = 32

# A key is skewed if it would fill half a shuffle partition and its row count exceeds this setting.
MIN_ROWS_SETTING = "spark.tallyhouse.slicing.minRows"
DEFAULT_MIN_ROWS = 100_000

# Limits the size of both broadcasts: at most this many boundaries, and three partial aggregates per boundary.
MAX_BOUNDARIES = 200_000

CUTS = "_cuts"
HEAVY = "_heavy"
SLICE = "_slice"
SPREAD = "_spread"
SORT_PREFIX = "_sort_prefix"


@dataclass(frozen=True)
class Fold:
    """An aggregate that supports partial aggregation: ``combine`` merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Fold:
    """Return a fold that computes the sum, or 0 if there are no rows."""
    return Fold(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def max_fold(value: Column | str) -> Fold:
    """Return a fold that computes the maximum, or null if there are no rows."""
    return Fold(value, F.max, F.greatest)


def min_fold(value: Column | str) -> Fold:
    """Return a fold that computes the minimum, or null if there are no rows."""
    return Fold(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Chained operations share a single shuffle.

    Create one with ``prepare_ordered_rows``; construct it directly only if every key is known to have few rows.
    ``order`` must be unique within a key unless ``ties`` is set. In that case it must be one integer column,
    and tied rows neither precede nor follow each other. Null is treated as a regular key.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    ties: bool = False
    helpers: Sequence[str] = ()

    def rows(self) -> DataFrame:
        return self.frame.drop(*self.helpers) if self.helpers else self.frame

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, frame=self.frame.where(condition))

    def before(self, **folds: Fold) -> "OrderedRows":
        """Add a column for each named fold, computed over the key's strictly earlier rows."""
        return self._fold(F.asc, folds)

    def after(self, **folds: Fold) -> "OrderedRows":
        """Add a column for each named fold, computed over the key's strictly later rows."""
        return self._fold(F.desc, folds)

    def overall(self, **aggregates: Column) -> "OrderedRows":
        """Add a column for each named aggregate, computed over all of the key's rows."""
        slice_window = self.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self.frame.withColumns(
            {
                name: aggregate.over(slice_window)
                for name, aggregate in aggregates.items()
            }
        )
        if SLICE in self.helpers:
            key_aggregates = F.struct(
                *(aggregate.alias(name) for name, aggregate in aggregates.items())
            ).alias("_whole")
            df = lookup(
                df,
                F.broadcast(
                    self.frame.where(HEAVY).groupBy(*self.keys).agg(key_aggregates)
                ),
                self.keys,
            )
            df = df.withColumns(
                {
                    name: F.expr(f"if({HEAVY}, _whole.{name}, {name})")
                    for name in aggregates
                }
            )
        return replace(self, frame=df.drop("_whole"))

    def previous(self, name: str, columns: Sequence[str]) -> "OrderedRows":
        """Add a struct of the preceding row's ``columns``; null for a key's first row."""
        sortable_row = F.struct(*self.order, F.struct(*columns).alias("_values"))
        df = self.before(**{name: max_fold(sortable_row)}).frame
        return replace(self, frame=df.withColumn(name, F.col(name)["_values"]))

    def rank_from_top(self, name: str) -> "OrderedRows":
        """Add the dense rank in descending order."""
        rank = F.dense_rank().over(self.window(F.desc)).cast("long")
        distinct_count = F.count_distinct(F.struct(*self.order))
        return self._complete(
            F.desc, {name: total(name)}, {name: rank}, {name: distinct_count}
        )

    def window(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        """Return the window spec for one slice, which covers the whole key unless the key is skewed."""
        return Window.partitionBy(*self.helpers, *self.keys).orderBy(
            *map(direction, self.order)
        )

    def _fold(
        self, direction: Callable[[str], Column], folds: dict[str, Fold]
    ) -> "OrderedRows":
        window = self.window(direction)
        preceding_window = (window.rangeBetween if self.ties else window.rowsBetween)(
            Window.unboundedPreceding, -1
        )
        aggregates = {name: fold.aggregate(fold.value) for name, fold in folds.items()}
        return self._complete(
            direction,
            folds,
            {name: aggregates[name].over(preceding_window) for name in folds},
            aggregates,
        )

    def _complete(
        self,
        direction: Callable[[str], Column],
        folds: dict[str, Fold],
        window_exprs: dict[str, Column],
        slice_aggregates: dict[str, Column],
    ) -> "OrderedRows":
        """Combine each row's result within its slice with the partial aggregates of the preceding slices."""
        df = self.frame.withColumns(window_exprs)
        prefix_aggregates = dict.fromkeys(folds, F.lit(None))
        if SLICE in self.helpers:
            preceding_window = Window.partitionBy(*self.keys).orderBy(direction(SLICE))
            preceding_window = preceding_window.rowsBetween(
                Window.unboundedPreceding, -1
            )
            prefix_df = (
                self.frame.where(HEAVY)
                .groupBy(*self.keys, SLICE)
                .agg(
                    *(
                        aggregate.alias(name)
                        for name, aggregate in slice_aggregates.items()
                    )
                )
                .withColumns(
                    {
                        f"_carried_{name}": folds[name]
                        .aggregate(name)
                        .over(preceding_window)
                        for name in folds
                    }
                )
                .drop(*folds)
            )
            df = lookup(df, F.broadcast(prefix_df), [*self.keys, SLICE])
            prefix_aggregates = {name: F.col(f"_carried_{name}") for name in folds}
        df = df.withColumns(
            {
                name: folds[name].combine(F.col(name), prefix_aggregates[name])
                for name in folds
            }
        )
        return replace(self, frame=df.drop(*(f"_carried_{name}" for name in folds)))


def prepare_ordered_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], ties: bool = False
) -> OrderedRows:
    """Prepare ``rows`` for running aggregates, slicing the keys that are too large for one task.

    The input is counted and sampled eagerly, so pass a materialized or checkpointed DataFrame.
    """
    boundaries = _sample_skewed_key_boundaries(rows, keys, order)
    return _slice_rows(
        _with_boundaries(rows, keys, boundaries), keys, order, ties, boundaries
    )


def with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add each row's ascending slice ID, for use in SQL windows. The ID is null unless the key is skewed."""
    ordered = prepare_ordered_rows(rows, keys, order)
    slice_id = (
        F.when(F.col(HEAVY), F.col(SLICE))
        if SLICE in ordered.helpers
        else F.lit(None).cast("int")
    )
    return ordered.frame.withColumn(name, slice_id).drop(*ordered.helpers)


def with_trailing_sums(
    rows: DataFrame, keys: Sequence[str], time_col: str, **sums: tuple[Column, int]
) -> DataFrame:
    """For each ``(value, span)``, add the sum over the key's rows that are 1 to ``span`` units earlier in ``time_col``.

    A sliding window frame would recompute the whole span for every row. Instead, this takes the running total
    and subtracts the expired values. A skewed key's rows can expire in a different slice, so each one is
    replicated at the end of each span with the opposite sign.
    """
    offsets = F.array(*map(F.lit, sorted({0, *(span for _, span in sums.values())})))
    offset = F.col("_age")

    def replicate_at_offsets(df: DataFrame, time_offsets: Column) -> DataFrame:
        return df.withColumn("_age", F.explode(time_offsets)).withColumn(
            time_col, F.col(time_col) + offset
        )

    boundaries = _sample_skewed_key_boundaries(
        replicate_at_offsets(rows, offsets), keys, [time_col]
    )
    is_skewed = F.col(HEAVY) if boundaries else F.lit(False)
    events = replicate_at_offsets(
        _with_boundaries(rows, keys, boundaries),
        F.when(is_skewed, offsets).otherwise(F.slice(offsets, 1, 1)),
    )
    ordered = _slice_rows(events, keys, [time_col], True, boundaries)

    expired_sums, running_sums = {}, {}
    for name, (value, span) in sums.items():
        expired_window = ordered.window().rangeBetween(
            Window.unboundedPreceding, -span - 1
        )
        expired_sums[f"_run_out_{name}"] = F.sum(F.when(~is_skewed, value)).over(
            expired_window
        )
        running_sums[name] = total(
            F.when(offset == 0, value).when(offset == span, -value)
        )
    running_df = (
        replace(ordered, frame=ordered.frame.withColumns(expired_sums))
        .before(**running_sums)
        .frame
    )
    trailing_sums = [
        F.expr(f"{name} - zeroifnull(_run_out_{name}) AS {name}") for name in sums
    ]
    return running_df.where(offset == 0).select(*rows.columns, *trailing_sums)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is always processed in a single task."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


class _SliceBoundaries(NamedTuple):
    """The sorted boundaries sampled for each skewed key, and the maximum number of boundaries per key."""

    by_key: DataFrame
    most: int


def _sample_skewed_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    spark = rows.sparkSession
    n_rows = rows.count()
    min_rows = get_skew_threshold(spark)
    if n_rows <= min_rows:
        return None
    fraction = (
        min(
            get_shuffle_partitions(spark) * SAMPLES_PER_PARTITION,
            MAX_BOUNDARIES // 2,
            n_rows,
        )
        / n_rows
    )
    sample = (
        rows.select(*keys, F.struct(*order).alias("_place"))
        .sample(fraction, seed=0)
        .limit(MAX_BOUNDARIES)
    )
    skewed_keys = (
        sample.groupBy(*keys)
        .agg(
            F.count("*").alias("_sampled"),
            F.sort_array(F.collect_set("_place")).alias(CUTS),
        )
        .where(F.col("_sampled") > max(SAMPLES_PER_PARTITION / 2, min_rows * fraction))
        .drop("_sampled")
    )
    by_key, metrics = run_with_metrics(
        checkpoint, skewed_keys, most=F.max(F.size(CUTS))
    )
    return _SliceBoundaries(by_key, metrics["most"]) if metrics["most"] else None


def _with_boundaries(
    rows: DataFrame, keys: Sequence[str], boundaries: _SliceBoundaries | None
) -> DataFrame:
    return (
        lookup(rows, F.broadcast(boundaries.by_key), keys).withColumn(
            HEAVY, F.isnotnull(CUTS)
        )
        if boundaries
        else rows
    )


def _slice_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ties: bool,
    boundaries: _SliceBoundaries | None,
) -> OrderedRows:
    slice_cols = []
    if boundaries:
        # Rows exactly on a boundary get their own slice. None of them precedes another, so any number
        # of tied rows can be salted across all tasks.
        sort_key = F.struct(*order)
        on_boundary = F.get(CUTS, F.col(SLICE) - 1).eqNullSafe(sort_key)
        slice_exprs = {SLICE: F.col(SLICE) * 2 - on_boundary.cast("int")}
        if ties:
            slice_exprs[SPREAD] = F.when(on_boundary, F.hash(*rows.drop(CUTS).columns))
        rows = (
            with_position(rows, SLICE, CUTS, sort_key, boundaries.most)
            .withColumns(slice_exprs)
            .drop(CUTS)
        )
        slice_cols = [HEAVY, *slice_exprs]
    # Lead with a hash: Spark compares the first eight bytes of the first sort column before comparing
    # full rows, and IDs tend to share a prefix.
    prefixed_df = rows.withColumn(SORT_PREFIX, F.hash(*keys, *slice_cols))
    return OrderedRows(prefixed_df, keys, order, ties, (SORT_PREFIX, *slice_cols))

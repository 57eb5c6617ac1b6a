"""Check that sliced running aggregates match a naive implementation and that hot keys are split across slices."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    MIN_ROWS_SETTING,
    SLICE,
    max_fold,
    prepare_ordered_rows,
    min_fold,
    total,
    with_trailing_sums,
)
from tests.support import assert_same_rows, frame, settings

EVENTS_SCHEMA = "key string, at bigint, id int, value int"


@pytest.fixture(scope="module")
def events():
    """Generate events with hot keys, including null, and about a third of the rows sharing one timestamp."""
    rng = random.Random(0)
    hot_keys = ["hot", "hot", None, ""]
    return [
        (
            rng.choice([*hot_keys, f"k{rng.randrange(30)}"]),
            rng.choice([50, rng.randrange(100), rng.randrange(-100, 300)]),
            event_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for event_id in range(900)
    ]


@pytest.fixture(params=["0", "100000"], ids=["sliced", "plain"])
def rows(request, spark, events):
    with settings(spark, {MIN_ROWS_SETTING: request.param}):
        yield frame(spark, EVENTS_SCHEMA, events)


def values(events, key, predicate) -> list[int]:
    return [
        value
        for event_key, ts, event_id, value in events
        if event_key == key and value is not None and predicate(ts, event_id)
    ]


def test_running_aggregates_and_lag_with_unique_ordering(rows, events):
    ordered = (
        prepare_ordered_rows(rows, ["key"], ["at", "id"])
        .before(earlier=total("value"))
        .after(least=min_fold("value"))
    )
    expected = []
    for key, *sort_key, _ in events:
        preceding = [
            (ts, event_id)
            for event_key, ts, event_id, _ in events
            if event_key == key and [ts, event_id] < sort_key
        ]
        earlier = values(
            events, key, lambda *other_sort_key: list(other_sort_key) < sort_key
        )
        later = values(
            events, key, lambda *other_sort_key: list(other_sort_key) > sort_key
        )
        expected.append(
            (
                sort_key[1],
                sum(earlier),
                min(later, default=None),
                max(preceding)[1] if preceding else None,
            )
        )
    result_df = ordered.previous("previous", ["id"]).rows()
    assert_same_rows(
        result_df.selectExpr("id", "earlier", "least", "previous.id AS previous_id"),
        expected,
    )


def test_overall_aggregates_cover_every_slice_of_a_key(rows, events):
    ordered = prepare_ordered_rows(rows, ["key"], ["at", "id"]).before(
        earlier=total("value")
    )
    result_df = ordered.overall(n=F.count("value"), most=F.max("value")).rows()
    values_by_key = {key: values(events, key, lambda *_: True) for key, *_ in events}
    expected = [
        (event_id, len(values_by_key[key]), max(values_by_key[key], default=None))
        for key, _, event_id, _ in events
    ]
    assert_same_rows(result_df.select("id", "n", "most"), expected)


def test_running_aggregates_exclude_tied_rows(rows, events):
    ordered = (
        prepare_ordered_rows(rows, ["key"], ["at"], ties=True)
        .before(earlier=total("value"))
        .after(most=max_fold("value"))
    )
    expected = []
    for key, current_ts, event_id, _ in events:
        earlier = values(events, key, lambda ts, _: ts < current_ts)
        later = values(events, key, lambda ts, _: ts > current_ts)
        dense_rank = 1 + len(
            {ts for event_key, ts, *_ in events if event_key == key and ts > current_ts}
        )
        expected.append((event_id, sum(earlier), max(later, default=None), dense_rank))
    assert_same_rows(
        ordered.rank_from_top("rank").rows().select("id", "earlier", "most", "rank"),
        expected,
    )


def test_trailing_sums_include_window_lower_bound(rows, events):
    spans = {"short": 1, "medium": 20, "long": 10**12}
    sums_df = with_trailing_sums(
        rows,
        ["key"],
        "at",
        **{name: (F.col("value"), span) for name, span in spans.items()},
    )

    def compute_trailing_sum(key: str | None, current_ts: int, span: int) -> int:
        return sum(values(events, key, lambda ts, _: 0 < current_ts - ts <= span))

    expected = [
        (*event, *(compute_trailing_sum(*event[:2], span) for span in spans.values()))
        for event in events
    ]
    assert_same_rows(sums_df, expected)


def test_hot_key_with_tied_timestamps_is_split_into_small_slices(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 < 2, 0, id) AS key", "if(id % 3 = 0, 7, id) AS at"
    )
    ordered = prepare_ordered_rows(skewed_df, ["key"], ["at"], ties=True)
    assert SLICE in ordered.helpers
    max_slice_rows = (
        ordered.frame.groupBy("key", *ordered.helpers)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 90_000 / 25


def test_planning_stays_fast_with_many_shuffle_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        running_counts_df = (
            prepare_ordered_rows(skewed_df, ["key"], ["id"])
            .before(n=total(F.lit(1)))
            .rows()
        )
        start_time = time.monotonic()
        running_counts_df.explain()
        assert time.monotonic() - start_time < 20
        assert running_counts_df.where("n = if(key = 0, id DIV 3, 0)").count() == 90_000

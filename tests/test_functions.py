import hashlib
import hmac
import math
import statistics
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, identity, money, parsing
from tests.support import frame, records


def evaluate(spark, column_type: str, inputs, expression) -> list:
    """Load the inputs into column ``x``, evaluate the expression and return the results."""
    df = frame(spark, f"x {column_type}", [(value,) for value in inputs])
    return [row["y"] for row in records(df.select(expression.alias("y")))]


def assert_maps(spark, column_type: str, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_type, cases, expression), strict=True))
        == cases
    )


def test_masks_tax_numbers_and_normalises_emails(spark):
    # These tax numbers and email addresses are dummy test values.
    masks = {
        "000.111.222-33": "***.***.***-33",
        "00011122233": "***.***.***-33",
        "123": None,
        "١" * 11: None,
    }
    assert_maps(spark, "string", identity.mask_tax_number("x"), masks)
    assert_maps(
        spark,
        "string",
        identity.normalise_email("x"),
        {" ÁB@x.Example ": "Áb@x.example", "none": None, None: None},
    )


def test_amounts_round_half_up_from_their_shortest_decimal_form(spark):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        -1.005: "-1.01",
        0.004: "0.00",
        999_999_999_999.995: "1000000000000.00",
    }
    assert_maps(
        spark,
        "double",
        money.to_money("x"),
        {amount: Decimal(text) for amount, text in cases.items()},
    )
    assert (
        evaluate(
            spark,
            "double",
            [-5.0, 1e12, math.nan, -math.inf],
            money.is_valid_amount("x"),
        )
        == [True] + [False] * 3
    )


@pytest.mark.parametrize(
    "amounts", [["999999999.01", "999999999.02", "999999999.04"], ["19.90"] * 3]
)
def test_sample_stddev_from_exact_sums_preserves_precision(spark, amounts):
    amounts = list(map(Decimal, amounts))
    stddev = money.sample_stddev(F.count("x"), F.sum("x"), F.expr("sum(x * x)"))
    expected = pytest.approx(float(statistics.stdev(amounts)), rel=1e-12, abs=0)
    assert evaluate(spark, money.MONEY_TYPE, amounts, stddev) == [expected]


def test_parse_local_amount_requires_exact_format(spark):
    valid_cases = {
        "1.500,00": Decimal(1500),
        "1500,00": Decimal(1500),
        "-3,10": Decimal("-3.1"),
    }
    invalid_inputs = [
        "15.00,00",
        "1,5",
        "12.50",
        " 1,00",
        "1,00\n",
        "1234567890123,00",
        "",
        None,
    ]
    assert_maps(
        spark,
        "string",
        parsing.parse_local_amount("x"),
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_timestamp_parsing_rejects_invalid_values_and_ignores_session_timezone(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    invalid_cases = dict.fromkeys(
        [
            "31/02/2024 10:00:00",
            "01/02/2024 24:00:00",
            "1/02/2024 10:00:00",
            "2024-03-10T02:30:00",
        ]
    )
    assert_maps(
        spark,
        "string",
        parsing.parse_local_time("x"),
        {"10/03/2024 02:30:00": new_york_dst_gap, **invalid_cases},
    )
    zoned_inputs = [
        "2024-03-10T02:30:00Z",
        "2024-03-09T23:30:00-03:00",
        "2024-03-10T02:00:00-00:30",
    ]
    assert_maps(
        spark,
        "string",
        parsing.parse_zoned_time(F.col("x")),
        {**dict.fromkeys(zoned_inputs, new_york_dst_gap), **invalid_cases},
    )


def test_period_number_counts_from_unix_epoch_in_utc(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    for period_micros in (1, dates.SECOND, dates.DAY):
        cases = {
            ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=period_micros)
            for ts in timestamps
        }
        assert_maps(
            spark, "timestamp_ntz", dates.period_number("x", period_micros), cases
        )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    executed_at = datetime(2024, 12, 31, 21, tzinfo=timezone(timedelta(hours=-3)))
    assert evaluate(spark, "int", [0], dates.timestamp_literal(executed_at)) == [
        executed_at.astimezone(UTC).replace(tzinfo=None)
    ]


def test_month_start_on_or_after_is_inclusive(spark):
    cases = {date(2024, 2, 1): date(2024, 2, 1), date(2024, 2, 2): date(2024, 3, 1)}
    assert_maps(spark, "date", dates.month_start_on_or_after("x"), cases)

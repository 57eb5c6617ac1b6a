"""Monetary arithmetic. Amounts are decimals from the silver layer onwards, so sums and comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.policy import CREDIT

MONEY_TYPE = "decimal(15,2)"

# Repeated aggregation widens decimal precision, so stored totals always use this type.
MONEY_TOTAL_TYPE = "decimal(25,2)"

# Sources use an all-nines sentinel for unknown amounts; no valid amount is this large.
MIN_SENTINEL_AMOUNT = 1e12


def to_money(amount_col: str) -> Column:
    """Round half-up to whole cents."""
    return F.col(amount_col).cast(MONEY_TYPE)


def is_valid_amount(amount_col: str) -> Column:
    """Return true for a valid amount of either sign, and false for sentinel values, infinities and NaN."""
    return F.abs(amount_col) < MIN_SENTINEL_AMOUNT


def is_credit() -> Column:
    """Return true if the transaction type equals ``CREDIT``. Any other value, including null, is a debit."""
    return F.col("tipo_transacao").eqNullSafe(CREDIT)


def signed_amount() -> Column:
    """Return the change in account balance: the transaction amount, negated for debits."""
    amount = F.col("valor_transacao")
    return F.when(is_credit(), amount).otherwise(-amount)


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def mean(total: Column, count: Column) -> Column:
    """Compute the unrounded mean from an exact total. Return null if the count is zero."""
    return F.try_divide(total.cast("double"), count)


def exceeds_mean(amount: Column, factor: int, total: Column, count: Column) -> Column:
    """Check whether ``amount`` is strictly above ``factor`` times the mean, cross-multiplying to avoid division."""
    return amount * count > total * factor


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide positive decimals and round half-up to two places, with no intermediate rounding."""
    return F.call_function("div", numerator * 200 + denominator, denominator * 2) / 100


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from an exact sum and sum of squares.

    The sum of squares is centred on the mean (rounded to cents) before the cast to double. This avoids
    catastrophic cancellation for large, similar amounts and gives exactly zero for equal amounts.
    """
    rounded_mean = F.try_divide(total, count).cast(MONEY_TYPE)
    residual = total - rounded_mean * count
    centred_sum_squares = (sum_squares - rounded_mean * (total + residual)).cast(
        "double"
    )
    sum_squared_deviations = centred_sum_squares - F.try_divide(
        F.pow(residual, 2), count
    )
    return F.when(count > 1, F.sqrt(sum_squared_deviations / (count - 1)))

"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_position(
    df: DataFrame, output_col: str, array_col: str, value: Column, max_size: int
) -> DataFrame:
    """Add ``output_col``: the number of elements <= ``value`` in the ascending ``array_col``, or 0 if it is null.

    Each search step is a separate projection. Unlike a higher-order function, this stays in whole-stage
    codegen, where an array from a join is read in place instead of being copied for every row.
    """
    position = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(max_size.bit_length())):
        candidate = position + 2**power
        df = df.withColumn(
            output_col,
            F.when(
                F.try_element_at(array_col, candidate) <= value, candidate
            ).otherwise(position),
        )
    # Use a generator as an optimization barrier. Otherwise the optimizer would inline all search steps to trace a
    # join key or push down a filter, tripling the expression size with each step.
    return df.withColumn(output_col, F.explode(F.array(position)))

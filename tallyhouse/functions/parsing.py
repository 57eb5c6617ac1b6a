"""Strict parsers for raw text. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: 1.500,00 or 1500,00; 19/08/2023 16:24:28; 2024-08-31T07:30:12-03:00 or with Z.
LOCAL_AMOUNT_PATTERN = r"\A-?(\d{1,12}|\d{1,3}(\.\d{3}){1,3}),\d\d\z"
LOCAL_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"
ZONED_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_local_amount(text_col: str) -> Column:
    """Parse an amount with a decimal comma and optional dots as thousands separators."""
    return F.when(
        F.col(text_col).rlike(LOCAL_AMOUNT_PATTERN),
        F.translate(text_col, ",.", ".").try_cast("decimal(15,2)"),
    )


def parse_local_time(text_col: str) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm:ss`` timestamp. Return null if it is invalid."""
    iso_text = F.regexp_replace(text_col, LOCAL_TIME_PATTERN, "$3-$2-$1 $4")
    return F.when(
        F.col(text_col).rlike(LOCAL_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset and convert it to UTC. Return null if it is invalid."""
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.regexp_replace(F.substring(text, 20, 6), "Z", "+00:00").try_cast(
        "interval hour to minute"
    )
    return F.when(text.rlike(ZONED_TIME_PATTERN), local_time - offset)


def is_blank(line_col: str) -> Column:
    return F.trim(line_col) == ""


def is_json_object(line_col: str) -> Column:
    """Check whether the line is a single JSON object with no trailing content.

    Spark's JSON functions stop after the first value. Wrapping the line in an array exposes
    trailing content: the array either fails to parse or has more than one element.
    """
    n_values = F.json_array_length(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    return F.col(line_col).rlike(r"(?s)\A\s*\{.*\}\s*\z") & n_values.eqNullSafe(1)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "VOID", "null")
        .when(spark_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .otherwise(F.lower(F.substring_index(spark_type, "<", 1)))
    )

"""Parse raw text lines into columns, preserving malformed lines.

Lines are read as text and then parsed with ``from_csv`` and ``from_json``, so each line yields exactly
one row. Spark's file readers for those formats would drop the first line even when it is not a header,
and explode a JSON array into several rows.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_blank, is_json_object
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS

LINE = "linha"
CORRUPT_LINE = "_corrupt_line"

API_MESSAGE_SCHEMA = """
    id_transacao string, id_cliente string, id_conta string, data_transacao string,
    valor_transacao double, tipo_transacao string, canal_transacao string,
    dispositivo struct<id: string, sistema: string>, etiquetas array<string>"""


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited file format with a header line. Quotes inside quoted fields are escaped by doubling."""

    fields: tuple[str, ...]
    separator: str = ";"
    quote: str = '"'


CORRESPONDENT_FORMAT = DelimitedFormat((*TRANSACTION_COLUMNS, "descricao"))


def parse_delimited(
    lines: DataFrame, layout: DelimitedFormat = CORRESPONDENT_FORMAT
) -> DataFrame:
    """Parse ``linha`` into untrimmed string columns (null if empty), dropping blank and header lines.

    A line with the wrong field count or a quoted field that does not end at its closing quote gets null fields
    and its raw text in ``_corrupt_line``. Such lines bypass the parser, which fails on very high field counts.
    """
    separator = re.escape(layout.separator)
    quote = re.escape(layout.quote)
    field_pattern = f"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|(?!{quote})[^{separator}]*+)"
    is_well_formed = F.col(LINE).rlike(
        rf"\A{field_pattern}(?:{separator}{field_pattern}){{{len(layout.fields) - 1}}}\z"
    )
    is_header = F.col(LINE).startswith(layout.fields[0] + layout.separator)
    schema = ", ".join(f"{name} string" for name in (*layout.fields, CORRUPT_LINE))
    options = {
        "sep": layout.separator,
        "quote": layout.quote,
        "escape": layout.quote,
        "columnNameOfCorruptRecord": CORRUPT_LINE,
    }
    parsed = F.from_csv(
        F.when(is_well_formed, F.col(LINE)).otherwise(layout.separator), schema, options
    )
    return _with_parsed_fields(lines.where(~is_header), parsed, is_well_formed)


def parse_json(lines: DataFrame, schema: str = API_MESSAGE_SCHEMA) -> DataFrame:
    """Parse ``linha`` as JSON into the columns declared in ``schema``, dropping blank lines.

    A line that is not a JSON object or does not match the schema gets null fields and its raw text in
    ``_corrupt_line``.
    """
    options = {
        "columnNameOfCorruptRecord": CORRUPT_LINE,
        "allowNonNumericNumbers": "false",
    }
    parsed = F.from_json(LINE, f"{schema}, {CORRUPT_LINE} string", options)
    return _with_parsed_fields(lines, parsed, is_json_object(LINE))


def _with_parsed_fields(
    lines: DataFrame, parsed: Column, is_well_formed: Column
) -> DataFrame:
    # Use a generator instead of a projection so downstream filters do not re-parse the line for each field.
    df = lines.where(~is_blank(LINE)).select("*", F.inline(F.array(parsed)))
    df = df.withColumn(
        CORRUPT_LINE, F.when(F.isnotnull(CORRUPT_LINE) | ~is_well_formed, F.col(LINE))
    )
    parsed_cols = df.drop(CORRUPT_LINE, *lines.columns).columns
    return df.withColumns(
        {name: F.when(F.isnull(CORRUPT_LINE), F.col(name)) for name in parsed_cols}
    )

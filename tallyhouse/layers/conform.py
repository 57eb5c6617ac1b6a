"""Conform raw text transactions from correspondents and the API to the ledger schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    is_json_object,
    json_type,
    parse_local_amount,
    parse_local_time,
    parse_zoned_time,
)
from tallyhouse.lake import Batch, Lake
from tallyhouse.layers.quarantine import ValidationResult, enforce_rules
from tallyhouse.layers.silver import TRANSACTIONS, get_trusted_transactions
from tallyhouse.policy import TRANSACTION_RULES
from tallyhouse.session import checkpoint, run_concurrently
from tallyhouse.sources.feeds import TRANSACTION_COLUMNS
from tallyhouse.sources.lines import CORRUPT_LINE, LINE, parse_delimited

CORRESPONDENTS = "transacoes_correspondentes"
API = "transacoes_api"
ALL_SOURCES = "transacoes_unificadas"

# An unparseable line has no fields to validate, so it fails only the malformed-line rule.
LINE_RULES = {
    "linha_malformada": f"{CORRUPT_LINE} IS NOT NULL",
    **{
        name: f"{CORRUPT_LINE} IS NULL AND ({condition})"
        for name, condition in TRANSACTION_RULES.items()
    },
}


def parse_correspondent_lines(lines: DataFrame) -> DataFrame:
    """Parse correspondent lines into columns. Timestamps and amounts in an unexpected format become null."""
    return parse_delimited(lines).withColumns(
        {
            "data_transacao": parse_local_time("data_transacao"),
            "valor_transacao": parse_local_amount("valor_transacao"),
        }
    )


def parse_api_messages(lines: DataFrame) -> DataFrame:
    """Parse API messages into columns, with timestamps in UTC. Fields of the wrong JSON type become null."""

    def extract_field(
        path: str, expected_type: str = "string", target_type: str = "string"
    ) -> Column:
        value = F.try_variant_get("_message", f"$.{path}", "variant")
        return F.when(json_type(value) == expected_type, value.try_cast(target_type))

    fields = {
        **{name: extract_field(name) for name in TRANSACTION_COLUMNS},
        "valor_transacao": extract_field("valor_transacao", "number", "double"),
        "dispositivo_id": extract_field("dispositivo.id"),
        CORRUPT_LINE: F.when(F.isnull("_message"), F.col(LINE)),
    }
    return (
        lines.withColumn(
            "_message", F.when(is_json_object(LINE), F.try_parse_json(LINE))
        )
        .withColumns(fields)
        .withColumn("data_transacao", parse_zoned_time(F.col("data_transacao")))
        .drop("_message")
    )


def load_correspondent_lines(
    lake: Lake, lines: DataFrame, batch: Batch
) -> ValidationResult:
    """Append valid lines to silver as typed rows, and quarantine invalid lines with their raw text."""
    result = enforce_rules(
        lake,
        CORRESPONDENTS,
        checkpoint(parse_correspondent_lines(lines)),
        LINE_RULES,
        batch,
    )
    lake.silver(CORRESPONDENTS).append(result.valid.drop(LINE, CORRUPT_LINE), batch.id)
    return result


def union_sources(
    lake: Lake, ledger_df: DataFrame, api_lines: DataFrame, batch: Batch
) -> DataFrame:
    """Overwrite the unified silver table with trusted transactions from the ledger and the API.

    Each source assigns transaction IDs independently, so ``source`` is part of the key.
    """

    def conform_source(
        source: str, name: str, df: DataFrame, rules: dict[str, str], extra_col: str
    ) -> DataFrame:
        valid_df = enforce_rules(lake, name, df, rules, batch).valid
        return get_trusted_transactions(valid_df).select(
            F.lit(source).alias("source"), *TRANSACTION_COLUMNS, extra_col
        )

    trusted_ledger_df, trusted_api_df = run_concurrently(
        lake.spark,
        lambda: conform_source(
            "ledger", TRANSACTIONS, ledger_df, TRANSACTION_RULES, "id_conta_contraparte"
        ),
        lambda: conform_source(
            "api",
            API,
            checkpoint(parse_api_messages(api_lines)),
            LINE_RULES,
            "dispositivo_id",
        ),
    )
    combined_df = trusted_ledger_df.unionByName(
        trusted_api_df, allowMissingColumns=True
    )
    return lake.silver(ALL_SOURCES).overwrite(combined_df, batch.id)

import csv
import hashlib
import json
import math
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics.deliveries import verify_bronze
from tallyhouse.layers import bronze
from tallyhouse.layers.bronze import AUDIT_COLUMNS
from tallyhouse.plans import ingestion, streams, validation
from tallyhouse.sources.feeds import SOURCE_FILE, TRANSACTION_COLUMNS, Files, read_feed
from tallyhouse.sources.landing import write_line_files
from tests.rough_feeds import write_feeds
from tests.support import assert_same_rows, batch, frame, to_sorted_tuples

AUDIT_VALUES = (date(2025, 1, 1), datetime(2025, 1, 1), "b1", "v1.0")


def as_text(value) -> str:
    """Format a value as the string used to compute the row hash."""
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}" + f".{value:%f}".rstrip("0").rstrip(".")
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    if isinstance(value, float) and value and not 1e-3 <= abs(value) < 1e7:
        mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
        return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    return "" if value is None else str(value)


def row_hash(values) -> str:
    return hashlib.sha256("||".join(map(as_text, values)).encode()).hexdigest()


def read_delivered_lines(spark, data_dir: str, feed: str) -> list[tuple[str, str]]:
    lines = to_sorted_tuples(
        read_feed(spark, data_dir, feed).select("arquivo", "linha")
    )
    return [(file_name, line) for file_name, line in lines if line.strip(" ")]


def test_ingests_all_transactions_with_source_file_and_row_hash(spark, data_dir):
    bronze_df = ingestion.bronze_ingest_transactions(spark, data_dir)
    source_rows = to_sorted_tuples(read_feed(spark, data_dir, "transacoes"))
    assert_same_rows(
        bronze_df.drop(SOURCE_FILE),
        [(*row, *AUDIT_VALUES, row_hash(row)) for row in source_rows],
    )
    assert bronze_df.where(f"{SOURCE_FILE} LIKE '%/transacoes.parquet'").count() == len(
        source_rows
    )


def test_restarted_stream_ingests_rows_exactly_once(spark, rough_dir):
    bronze_df = streams.stream_bronze_ingest(spark, rough_dir)
    source_rows = to_sorted_tuples(read_feed(spark, rough_dir, "transacoes"))
    assert_same_rows(
        bronze_df.drop(*AUDIT_COLUMNS[:-1]),
        [(*row, row_hash(row)) for row in source_rows],
    )
    assert bronze_df.select("_batch_id").distinct().count() == 3


def test_csv_parsing_matches_csv_module(spark, data_dir):
    expected = []
    for file_name, line in read_delivered_lines(spark, data_dir, "linhas_csv"):
        fields = [field or None for field in next(csv.reader([line], delimiter=";"))]
        fields, corrupt_line = (
            (fields, None) if len(fields) == 8 else ([None] * 8, line)
        )
        if not line.startswith("id_transacao;"):
            expected.append(
                (file_name, *fields, corrupt_line, *AUDIT_VALUES, row_hash(fields))
            )
    assert_same_rows(
        ingestion.bronze_ingest_csv(spark, data_dir).drop(SOURCE_FILE), expected
    )


def test_json_parsing_matches_json_module(spark, data_dir):
    def parse_message(line: str) -> list:
        try:
            message = json.loads(line)
        except ValueError:
            message = None
        if not isinstance(message, dict) or type(
            message.get("valor_transacao")
        ) not in (int, float, type(None)):
            return [*[None] * 10, line]
        device_fields = map((message.get("dispositivo") or {}).get, ("id", "sistema"))
        return [
            *map(message.get, TRANSACTION_COLUMNS),
            *device_fields,
            message.get("etiquetas"),
            None,
        ]

    expected = [
        (file_name, *parse_message(line), "b1")
        for file_name, line in read_delivered_lines(spark, data_dir, "linhas_json")
    ]
    assert_same_rows(
        ingestion.bronze_ingest_json(spark, data_dir).drop(SOURCE_FILE), expected
    )


@pytest.mark.parametrize(
    "job", [ingestion.bronze_ingest_csv, ingestion.bronze_ingest_json]
)
def test_ingest_handles_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_ingest_applies_format_and_reader_options_and_is_idempotent(lake, tmp_path):
    landing_file = tmp_path / "rates.csv"
    landing_file.write_text("rate.id|va`lue\n1|2.5\n")
    source = Files(
        str(landing_file),
        "csv",
        options={"header": "true", "sep": "|", "inferSchema": "true"},
    )
    for _ in range(2):
        bronze.ingest(lake, "rates", source, batch(1))
    bronze_df = lake.bronze("rates").read()
    assert bronze_df.columns == ["rate.id", "va`lue", *AUDIT_COLUMNS]
    assert to_sorted_tuples(bronze_df.drop(SOURCE_FILE)) == [
        (1, 2.5, *AUDIT_VALUES, row_hash([1, 2.5]))
    ]


def test_append_rejects_source_columns_that_collide_with_audit_columns(spark, lake):
    with pytest.raises(ValueError, match="_Batch_Id"):
        bronze.append(
            lake,
            "rows",
            frame(spark, f"_Batch_Id string, {SOURCE_FILE} string", []),
            batch(1),
        )


def test_large_landing_file_is_written_as_single_ordered_file(spark, tmp_path):
    lines_df = spark.range(2_000_001, numPartitions=4).selectExpr(
        "-id AS seq", "'big.csv' AS arquivo", "string(id) linha"
    )
    write_line_files(lines_df, str(tmp_path / "landing"))
    [part_file] = (tmp_path / "landing").rglob("part-*")
    assert part_file.read_text().split() == [str(i) for i in range(2_000_000, -1, -1)]


def test_line_with_too_many_fields_is_retained_as_malformed(spark, tmp_path):
    # Deliberately corrupted lines; in the second, stray quotes enclose most delimiters.
    malformed_lines = [";" * 30_000, 'a"' + ";" * 30_000 + '"' + ";" * 7]
    valid_line = "T1;C1;A1;19/08/2023 16:24:28;1,00;CREDITO;APP;"
    lines = [
        (seq, "a.csv", line, date(2024, 1, 1))
        for seq, line in enumerate([*malformed_lines, valid_line])
    ]
    feeds_dir = write_feeds(tmp_path, {"linhas_csv": lines})
    bronze_df = ingestion.bronze_ingest_csv(spark, feeds_dir).select(
        "id_transacao", "_corrupt_line"
    )
    assert_same_rows(
        bronze_df, [("T1", None), *((None, line) for line in malformed_lines)]
    )
    typed_df = validation.silver_typed_csv(spark, feeds_dir).select(
        "seq", "_motivo_rejeicao"
    )
    assert_same_rows(
        typed_df, [(0, ["linha_malformada"]), (1, ["linha_malformada"]), (2, None)]
    )


def test_verify_bronze_detects_altered_and_missing_rows(spark, lake):
    source_df = frame(
        spark,
        "seq bigint, name string",
        [(1, "a||b"), (2, None), (2, None), (3, "c"), (4, "d")],
    )
    bronze_df = bronze.append(
        lake, "rows", source_df.selectExpr("*", f"'here' AS {SOURCE_FILE}"), batch(1)
    )
    corrupted_df = bronze_df.where("seq <> 4").replace("c", "x", "name")
    assert to_sorted_tuples(verify_bronze(source_df, corrupted_df, ["name"])) == [
        (3, "c", "altered"),
        (4, "d", "lost"),
    ]

"""Schemas and readers for the raw feeds delivered by the bank's source systems."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "transacoes": """
        seq bigint, id_transacao string, id_cliente string, id_conta string,
        data_transacao timestamp_ntz, valor_transacao double, tipo_transacao string,
        canal_transacao string, id_conta_contraparte string, descricao string, data_lote date""",
    "clientes": """
        seq bigint, id_cliente string, nome_cliente string, cpf string, segmento_cliente string,
        email string, data_alteracao timestamp_ntz, data_lote date""",
    "contas": """
        seq bigint, id_conta string, id_cliente string, tipo_conta string, saldo_atual double,
        data_lote date""",
    "clientes_legado": """
        id_cliente string, nome_cliente string, segmento_cliente string,
        _data_inicio timestamp_ntz, _data_fim timestamp_ntz, _registro_atual boolean""",
    "analises_fraude": "id_analise bigint, id_transacao string, data_analise timestamp_ntz, fraude boolean",
    "linhas_csv": "seq bigint, arquivo string, linha string, data_lote date",
    "linhas_json": "seq bigint, arquivo string, linha string, data_lote date",
    "regras_qualidade": "id_regra bigint, tabela string, nome_regra string, expressao string, ativa boolean",
}

# Feed rows are ordered by delivery date, then by sequence number in the source log.
LOG_ORDER = ("data_lote", "seq")

# Non-key transaction columns common to all sources.
TRANSACTION_VALUES = (
    "id_cliente",
    "id_conta",
    "data_transacao",
    "valor_transacao",
    "tipo_transacao",
    "canal_transacao",
)
TRANSACTION_COLUMNS = ("id_transacao", *TRANSACTION_VALUES)

SOURCE_FILE = "_arquivo_origem"


@dataclass(frozen=True)
class Files:
    """A file source in any format Spark supports. The schema is inferred if omitted."""

    path: str
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that reads each file once as it lands."""
        return spark.readStream.load(
            self.path, self.format, self.schema, **self.options
        )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file path to a batch or streaming file scan."""
    if SOURCE_FILE in df.columns:
        raise ValueError(f"The source already has a column named {SOURCE_FILE}.")
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def get_feed_source(data_dir: str, feed: str) -> Files:
    """Return the source for a feed stored as a ``<feed>.parquet`` file or directory under ``data_dir``."""
    return Files(f"{data_dir}/{feed}.parquet", schema=SCHEMAS[feed])


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return get_feed_source(data_dir, feed).read(spark)

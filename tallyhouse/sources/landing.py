"""Recreate landing files from archived deliveries to backfill a lake or replay a stream."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of
from tallyhouse.session import (
    SCRATCH_WRITE_OPTIONS,
    run_concurrently,
    get_shuffle_partitions,
)
from tallyhouse.sources.feeds import SOURCE_FILE, Files, with_source_file
from tallyhouse.sources.files import Folder

# Small row groups let many tasks read a delivery in parallel even when it has few files.
LANDING_WRITE_OPTIONS = {**SCRATCH_WRITE_OPTIONS, "parquet.block.size": str(4 * 2**20)}


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write one UTF-8 file per ``arquivo``, in a partition directory named after it, with lines sorted by ``seq``.

    Each file is written by a single task, so the largest file determines the runtime.
    """
    (
        lines.withColumn("file", F.url_encode("arquivo"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "file")
        .sortWithinPartitions("file", "seq")
        .select("file", "linha")
        .write.partitionBy("file")
        .text(path)
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line under ``path`` as ``linha``, with its file name as ``arquivo`` and its full source path."""
    if not any(name.startswith("file=") for name in Folder(spark, path).names()):
        return spark.createDataFrame(
            [], f"linha string, {SOURCE_FILE} string, arquivo string"
        )
    lines = with_source_file(
        Files(path, "text", "linha string, file string").read(spark)
    )
    return lines.withColumn(
        "arquivo", F.url_decode(F.coalesce("file", F.lit("")))
    ).drop("file")


def split_by_date(
    df: DataFrame, cutoffs: Sequence[date], date_col: str = "data_lote"
) -> list[DataFrame]:
    """Split ``df`` into consecutive date ranges ending at each cutoff (inclusive), plus one for the remaining rows."""
    after_cutoff = [
        F.lit(True),
        *(day_of(date_col) > cutoff for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.where(after_start & ~after_end)
        for after_start, after_end in pairwise(after_cutoff)
    ]


@dataclass(frozen=True)
class Replay:
    """A feed split into deliveries that are staged under ``path`` and landed one at a time."""

    spark: SparkSession
    path: str
    schema: str
    n_deliveries: int

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        path: str,
        cutoffs: Sequence[date],
        date_col: str = "data_lote",
    ) -> "Replay":
        """Split ``df`` into deliveries with ``split_by_date`` and stage them under ``path``."""
        replay = cls(df.sparkSession, path, df.schema.toDDL(), len(cutoffs) + 1)

        def stage_delivery(index: int, delivery: DataFrame) -> None:
            delivery.write.options(**LANDING_WRITE_OPTIONS).parquet(
                replay.waiting(index).path
            )

        deliveries = enumerate(split_by_date(df, cutoffs, date_col))
        run_concurrently(
            replay.spark,
            *(
                partial(stage_delivery, index, delivery)
                for index, delivery in deliveries
            ),
        )
        Folder(replay.spark, replay.landed.path).create()
        return replay

    def waiting(self, index: int) -> Files:
        """Return one staged delivery as a batch source."""
        return Files(f"{self.path}/waiting/{index}", schema=self.schema)

    def land(self, index: int) -> None:
        """Move all files of a staged delivery into the landing directory in a single rename."""
        Folder(self.spark, self.path).move(f"waiting/{index}", f"landed/{index}")

    @property
    def landed(self) -> Files:
        """The landing directory as a streaming source."""
        return Files(
            f"{self.path}/landed",
            schema=self.schema,
            options={"recursiveFileLookup": "true"},
        )

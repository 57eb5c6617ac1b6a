"""Table locations and batch identifiers for the data lake."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.session import new_scratch_path
from tallyhouse.sources.table import Partitioning, Table


@dataclass(frozen=True)
class Batch:
    """A pipeline run. Each table commits a given ``id`` at most once, which makes reruns idempotent.

    ``executed_at`` is the timestamp for everything the run writes; a naive datetime is treated as UTC.
    """

    id: str
    executed_at: datetime


@dataclass(frozen=True)
class Lake:
    """The tables, models and streaming checkpoints under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        return Table(self.spark, self.path(layer, name), partitioning)

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def quarantine(self, name: str) -> Table:
        return self.table("quarantine", name)

    def silver(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return self.table("silver", name, partitioning)

    def gold(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return self.table("gold", name, partitioning)

    def model(self, name: str) -> Table:
        return self.table("models", name)

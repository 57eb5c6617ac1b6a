"""Spark session configuration, shared scratch storage and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import Folder

T = TypeVar("T")

ESTIMATED_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Adaptive query execution (AQE) join tuning: use runtime statistics to broadcast a small side,
# choose a shuffled hash join when partitions are small, and split skewed partitions.
# These settings do not affect results.
JOIN_SETTINGS = {
    ADAPTIVE_BROADCAST_THRESHOLD_CONF: "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    # A load runs many short queries, so reuse generated code and avoid call-site tracking overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run for months, so clean up checkpoints that no DataFrame references any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables have only a few directories per month, so listing on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Scratch files are read a few times at most, so dictionary encoding and statistics are not worth the cost.
SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_temporary_scratch: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_join_defaults(spark)
    return spark


def apply_join_defaults(spark: SparkSession) -> None:
    """Apply the join settings that are not already set. Setting either broadcast threshold skips that default."""
    for key, value in JOIN_SETTINGS.items():
        override_keys = (
            (key, ESTIMATED_BROADCAST_THRESHOLD_CONF)
            if key == ADAPTIVE_BROADCAST_THRESHOLD_CONF
            else (key,)
        )
        if all(
            spark.conf.get(override_key, None) is None for override_key in override_keys
        ):
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    scratch_dir = _temporary_scratch.get() or f"{get_checkpoint_dir(spark)}/tallyhouse"
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created inside the block on exit, so recurring loads do not accumulate them."""
    with Folder(
        spark, f"{get_checkpoint_dir(spark)}/tallyhouse"
    ).temporary_subfolder() as scratch_dir:
        token = _temporary_scratch.set(scratch_dir)
        try:
            yield
        finally:
            _temporary_scratch.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and return a DataFrame that reads them back.

    This truncates lineage, allows column pruning, and gives Spark an accurate size for
    choosing join strategies. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**SCRATCH_WRITE_OPTIONS | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Faster to write than ``materialize``; use for data that is always read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    action: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run ``action``, which must evaluate ``rows`` exactly once, and collect aggregate metrics in the same pass."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def observe_metrics(
    step: Callable[[DataFrame], object], rows: DataFrame, **metrics: Column
) -> dict[str, Any]:
    """Collect metrics like ``run_with_metrics``, for a step that reads all rows in its first action or is a no-op.

    If the step is a no-op, the metrics are computed in a separate pass.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, *metric_cols)
    step(observed_df)
    # An action that reads no data completes a pending observation with a zero-field row.
    observed_df.limit(0).collect()
    return (
        observation.get
        if observation._jo.getRow().size()
        else rows.agg(*metric_cols).first().asDict()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so a small step does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], step: Callable[[str], T]
) -> dict[str, T]:
    """Run ``step`` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(step, name) for name in names)),
            strict=True,
        )
    )

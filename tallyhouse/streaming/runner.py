"""Run a function on each micro-batch of a stream."""

import json
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.lake import Batch, Lake
from tallyhouse.session import temporary_scratch
from tallyhouse.sources.files import Folder


def start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, Batch], object],
    every: str | None,
) -> StreamingQuery:
    """Start or resume the streaming query ``name`` with the trigger interval ``every``, such as "5 minutes".

    Without an interval, the query processes all available data and stops. Batch ids come from the checkpoint,
    which is stored in the lake. A new checkpoint would reuse committed ids, causing tables to skip the new rows,
    so the query fails instead if its checkpoint has been lost.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        _validate_checkpoint_id(lake, name)
        with temporary_scratch(lake.spark):
            handler(batch_df, Batch(f"{name}-{epoch_id:08d}", datetime.now(UTC)))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=lake.path("checkpoints", name))


def _validate_checkpoint_id(lake: Lake, name: str) -> None:
    """Record the stream's checkpoint id on the first micro-batch, and raise if it differs on a later one."""
    checkpoint_id = json.loads(
        Folder(lake.spark, lake.path("checkpoints", name)).read_text("metadata")
    )["id"]
    id_registry = Folder(lake.spark, lake.path("state", "stream_ids"))
    if not id_registry.contains(name):
        id_registry.write_text(name, checkpoint_id)
    elif id_registry.read_text(name) != checkpoint_id:
        raise RuntimeError(
            f"The checkpoint of the stream {name} was reset. Restore it, or load into a new lake."
        )

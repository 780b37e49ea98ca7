"""Run ``foreachBatch`` handlers with the load metadata needed for idempotent replays.

The streams keep their state in their output tables, not in Spark's state store. They therefore
need no watermark, never drop late data, and hold no unbounded state in memory.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.plans.loads import Load
from barloom.sources import files
from barloom.sources.keyed_table import KeyedTable

BatchHandler = Callable[[DataFrame, Load], object]


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, triggered at interval ``every`` or else ``availableNow``."""
    spark = stream_df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(
            batch, _get_or_create_batch_load(spark, f"{checkpoint}/loads/{batch_id}")
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def start_table_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run `start_stream` with a handler that writes to ``table`` once per batch, using the load's tag.

    A replayed batch that was already committed is skipped to avoid double counting.
    """

    def process_if_uncommitted(batch: DataFrame, load: Load) -> None:
        if not (load.resumed and table.last_tag() == load.tag):
            handler(batch, load)

    return start_stream(stream_df, checkpoint, process_if_uncommitted, every)


def _get_or_create_batch_load(spark: SparkSession, marker_dir: str) -> Load:
    """Persist a batch's load timestamp before any data is written, or restore it on replay."""
    saved_tags = files.list_names(spark, marker_dir)
    if saved_tags:
        return Load(datetime.fromisoformat(saved_tags[0]), resumed=True)
    load = Load.now(spark)
    files.make_folder(spark, f"{marker_dir}/{load.tag}")
    return load

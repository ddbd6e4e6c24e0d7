"""Helpers for running the streaming jobs that update stored tables.

Late data is always accepted, so there are no watermarks. Per-series and per-report state is kept
in the stored tables to avoid unbounded state store growth. Spark replays a micro-batch if it was
interrupted, and every job is idempotent under such replays.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import storage

REPLAY_BATCHES = 3

ApplyBatch = Callable[[DataFrame, int], object]


def start(
    stream: DataFrame,
    apply_batch: ApplyBatch,
    checkpoint: str,
    mode: str = "append",
    **trigger
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(apply_batch)
    return (writer.trigger(**trigger) if trigger else writer).start(
        checkpointLocation=checkpoint
    )


def process_available(
    stream: DataFrame, apply_batch: ApplyBatch, checkpoint: str, mode: str = "append"
) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    start(stream, apply_batch, checkpoint, mode, availableNow=True).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def replay_archive(
    archive: DataFrame,
    order_cols: list[str],
    staging_path: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an archived feed as a stream of several micro-batches, for backfilling.

    The archive is copied to ``staging_path`` once, range-partitioned by ``order_cols``.
    """
    spark = archive.sparkSession
    files_per_batch = math.ceil(spark.sparkContext.defaultParallelism / n_batches)
    if not storage.read_completion_marker(spark, staging_path):
        with storage.finishing(spark, staging_path):
            partitioned_df = archive.repartitionByRange(
                n_batches * files_per_batch, *order_cols
            )
            partitioned_df.write.mode("overwrite").parquet(staging_path)
    return read_parquet_stream(spark, staging_path, archive.schema, files_per_batch)

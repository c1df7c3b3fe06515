"""The export feed as a stream: export files land in a folder and are ingested once each.

Each landed file holds the lines (``file_name``, ``line_no``, ``line``) of one
or more whole export files, so every record is complete within the micro-batch
that reads it.  A micro-batch is parsed with the same code as the batch ingest
(:func:`etalens.sources.feed.parse_feed`) and written, good rows and
quarantine together, to its own folder ``batch_id=<n>``, replacing whatever a
previous attempt of that batch left there.

Exactly once: the streaming checkpoint records which files each batch read
before the batch runs and marks the batch done after it; a restart replays an
unfinished batch with the same files into the same folder, and never re-reads
a finished one.  Records whose order day is before the file's day are ordinary
rows: nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from etalens.schemas import FEED_LINES_SCHEMA
from etalens.sources import feed

BATCHES = "batches"


def _write_batch(output_dir: str, on_orders: Callable[[DataFrame, int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/{BATCHES}/batch_id={batch_id}"
        feed.write_parsed(feed.parse_feed(batch), path)
        if on_orders:
            on_orders(feed.read_good(batch.sparkSession, path), batch_id)

    return write


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    on_orders: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ingesting the files that land in ``landing_dir``; returns the running query.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps running with a ``processing_time``
    trigger.  ``files_per_trigger`` caps the files per micro-batch.
    ``on_orders`` gets each batch's stored order rows and its number, again
    if the batch is repeated after a failure.
    """
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    lines = reader.parquet(landing_dir)
    writer = (
        lines.writeStream.foreachBatch(_write_batch(output_dir, on_orders))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingested_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed order rows ingested so far, over all batches."""
    return feed.read_good(spark, f"{output_dir}/{BATCHES}")


def quarantined_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The records quarantined so far, with file, first line, reason and text."""
    return feed.read_quarantine(spark, f"{output_dir}/{BATCHES}")

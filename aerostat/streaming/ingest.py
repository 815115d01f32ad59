"""Streaming collector: each newly landed snapshot file flattened once into the store.

The file source lists the landing folder on every trigger and records the
files it has taken in the checkpoint, so a restart resumes after the last
committed batch and never re-reads a file. Each batch has its own folder in
the store, as batch jobs have: a replayed batch replaces its own rows, and
streams and batch jobs can feed one store. Repeated documents inside the data are kept: they are distinct landed
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerostat.operators import flatten as fl
from aerostat.schemas import STORE_COLUMNS
from aerostat.sources import landing, store


def observation_stream(spark: SparkSession, landing_root: str,
                       max_files_per_trigger: int | None = None, max_file_age: str | None = None) -> DataFrame:
    """Landed documents as a stream of complete observation rows in store layout."""
    docs = landing.stream_snapshots(spark, landing_root, max_files_per_trigger=max_files_per_trigger,
                                    max_file_age=max_file_age)
    return fl.flatten(docs).select(*STORE_COLUMNS)


def start_ingest(spark: SparkSession, landing_root: str, store_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str = "10 seconds",
                 max_file_age: str | None = None) -> StreamingQuery:
    """Start the ingest query; ``available_now`` drains what has landed and stops."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, store_path, store.stream_run(spark, checkpoint), batch_id)

    rows = observation_stream(spark, landing_root, max_files_per_trigger, max_file_age)
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

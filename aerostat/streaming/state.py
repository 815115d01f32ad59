"""Streaming current-state table: each station's latest complete reading.

A stateful aggregation keeps one row per station in the checkpointed state
store: the ``max`` of (poll time, snapshot id, list position, readings), so a
reading that lands late never replaces a greater one and needs no watermark.
Each trigger emits the whole (one row per station) table as a new version
beside the earlier ones; readers take the newest complete one. A restart
resumes from the checkpointed state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostat.operators import flatten as fl
from aerostat.plans.collector import _CANDIDATES_SQL, _complete_sql
from aerostat.sources import landing, store

STATE_COLUMNS = ["station_id", "time_epoch", "snapshot_id", "pos", "temp", "humidity", "aqi", "pm2_5"]


def latest_state(observations: DataFrame) -> DataFrame:
    """Per station, the reading with the greatest (time_epoch, snapshot_id, pos); batch or stream."""
    rows = observations.filter(F.col("station_id").isNotNull())
    best = rows.groupBy("station_id").agg(F.max(F.struct(*STATE_COLUMNS[1:])).alias("s"))
    return best.select("station_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def start_latest_state(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str = "10 seconds",
                       max_file_age: str | None = None) -> StreamingQuery:
    """Start the state query; each trigger adds a version of the state to ``table_path``.

    Of the versions that this query has written since its start, the newest
    two stay, so that a reader can finish with the one before.
    """
    docs = landing.stream_snapshots(spark, landing_root, max_files_per_trigger=max_files_per_trigger,
                                    max_file_age=max_file_age)
    state = latest_state(fl.flatten(docs, with_pos=True))

    written: list[str] = []

    def write_state(batch: DataFrame, batch_id: int) -> None:
        version = f"{table_path.rstrip('/')}/version-{time.time_ns():020d}"
        batch.write.parquet(version)
        written.append(version)
        if len(written) > 2:
            store.delete_own(spark, written.pop(0))

    writer = (state.writeStream.outputMode("complete").foreachBatch(write_state)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the state table."""
    return spark.read.parquet(store.newest_complete(spark, table_path))


LATEST_STATE_STREAM_SQL = f"""
WITH c AS ({_CANDIDATES_SQL})
SELECT station_id, time_epoch, snapshot_id, pos, temp, humidity, aqi, pm2_5 FROM c
WHERE {_complete_sql()} AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY time_epoch DESC, snapshot_id DESC, pos DESC) = 1
"""

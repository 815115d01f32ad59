"""Streaming alarms: stations that fall silent, and fetched polls that don't land.

Each query keeps a small table of what is still open, and every trigger
writes its next version from the one before and the new rows. A replayed
trigger starts from the same version again, so a restart neither loses nor
repeats an alert. Rows may arrive in any order: no row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostat.operators.ordered import running, with_previous
from aerostat.sources import store

# Seconds without a reading after which a station counts as silent.
SILENCE = 900
# Seconds within which a fetched poll should have landed.
LANDING_TIME = 3600
HOUR = 3600


def keep_state(rows: DataFrame, update: Callable[[DataFrame, DataFrame | None], DataFrame], table_path: str, checkpoint: str,
               available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a query that turns each batch and the last version of a table into the table's next version.

    The table belongs to the checkpoint: with a new checkpoint, give a new
    table. Of the versions that this query wrote since its start, the last
    two stay, so that a replayed batch and a slow reader find the one before.
    """
    spark, written = rows.sparkSession, []

    def write_version(batch: DataFrame, batch_id: int) -> None:
        before = store.version_before(spark, table_path, batch_id)
        version = store.version_path(table_path, batch_id)
        update(batch, None if before is None else spark.read.parquet(before)).write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > 2:
            store.delete_own(spark, written.pop(0))

    writer = rows.writeStream.foreachBatch(write_version).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def _merged(stretches: DataFrame) -> DataFrame:
    """Stretches of one station that overlap or lie at most ``SILENCE`` apart, joined."""
    in_order = Window.partitionBy("station_id").orderBy("start_epoch", "last_epoch")
    reached = F.max("last_epoch").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = stretches.withColumn("parts", F.coalesce(F.col("start_epoch") - reached > SILENCE, F.lit(True)).cast("int"))
    numbered = parted.withColumn("stretch", F.sum("parts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_id", "stretch").agg(F.min("start_epoch").alias("start_epoch"), F.max("last_epoch").alias("last_epoch")).drop("stretch")


def heard_stretches(readings: DataFrame) -> DataFrame:
    """``station_id, start_epoch, last_epoch``: the stretches of time in which a station was never silent for long."""
    moments = readings.filter("station_id IS NOT NULL AND time_epoch IS NOT NULL").select("station_id", "time_epoch").distinct()
    hour = F.floor(F.col("time_epoch") / HOUR)
    known = with_previous(moments, ["station_id"], ["time_epoch"], ["time_epoch"], hour)
    starts = F.when(F.coalesce(F.col("time_epoch") - F.col("prev_time_epoch") > SILENCE, F.lit(True)), F.col("time_epoch"))
    placed = running(known, ["station_id"], ["time_epoch"], hour, {"start_epoch": (F.max, starts)})
    return placed.groupBy("station_id", "start_epoch").agg(F.max("time_epoch").alias("last_epoch"))


def start_silence_alerts(readings: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Follow a stream of readings (``station_id, time_epoch``); :func:`read_silences` gives the alerts.

    The table holds one row for each stretch that a station was heard, so it
    grows with the silences, not with the readings.
    """
    def update(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        new = heard_stretches(batch)
        return _merged(new if before is None else before.unionByName(new))

    return keep_state(readings, update, table_path, checkpoint, **trigger)


def read_silences(spark: SparkSession, table_path: str, now: int | None = None) -> DataFrame:
    """``station_id, last_epoch, alert_epoch, resumed_epoch`` of every silence; the last is null while it lasts.

    ``now`` is the newest reading of any station by default; pass the clock's
    time to notice that all of them are silent.
    """
    stretches = spark.read.parquet(store.newest_complete(spark, table_path))
    if now is None:
        now = stretches.agg(F.max("last_epoch")).first()[0]
    resumed = F.lead("start_epoch").over(Window.partitionBy("station_id").orderBy("start_epoch"))
    silences = stretches.withColumn("resumed_epoch", resumed)
    return silences.filter(F.col("resumed_epoch").isNotNull() | (F.lit(now) - F.col("last_epoch") > SILENCE)).select(
        "station_id", "last_epoch", (F.col("last_epoch") + SILENCE).alias("alert_epoch"), "resumed_epoch")


def _in_time() -> Column:
    return F.unix_micros("landed_at") - F.unix_micros("polled_at") <= LANDING_TIME * 1_000_000


def start_landing_alerts(polls: DataFrame, landings: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Follow fetched polls (``snapshot_id, station_id, polled_at``) and landings (``snapshot_id, landed_at``).

    :func:`read_unlanded` gives the alerts. A poll and its landing leave the
    table once they have met, so it holds only what still lacks its
    counterpart. A row without an id keeps the time of the newest poll.
    """
    both = polls.select("snapshot_id", "station_id", "polled_at", F.lit(None).cast("timestamp").alias("landed_at")).unionByName(
        landings.select("snapshot_id", F.lit(None).cast("long").alias("station_id"), F.lit(None).cast("timestamp").alias("polled_at"), "landed_at"))

    def update(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        known = batch.filter("snapshot_id IS NOT NULL")
        newest = batch.agg(F.max("polled_at").alias("polled_at")).select(
            F.lit(None).cast("long").alias("snapshot_id"), F.lit(None).cast("long").alias("station_id"), "polled_at",
            F.lit(None).cast("timestamp").alias("landed_at"))
        rows = known.unionByName(newest) if before is None else known.unionByName(newest).unionByName(before)
        met = rows.groupBy("snapshot_id").agg(F.max("station_id").alias("station_id"), F.max("polled_at").alias("polled_at"),
                                              F.min("landed_at").alias("landed_at"))
        return met.filter(~F.coalesce(_in_time(), F.lit(False)))

    return keep_state(both, update, table_path, checkpoint, **trigger)


def read_unlanded(spark: SparkSession, table_path: str) -> DataFrame:
    """``snapshot_id, station_id, polled_at`` of every poll that didn't land in time, once its time is up."""
    open_ = spark.read.parquet(store.newest_complete(spark, table_path))
    now = open_.filter("snapshot_id IS NULL").select(F.unix_micros("polled_at")).first()[0]
    due = F.lit(now) - F.unix_micros("polled_at") >= LANDING_TIME * 1_000_000
    return open_.filter(F.col("snapshot_id").isNotNull() & due).select("snapshot_id", "station_id", "polled_at")


SILENCES_SQL = f"""
WITH m AS (SELECT DISTINCT station_id, time_epoch FROM model_history),
n AS (SELECT *, lead(time_epoch) OVER (PARTITION BY station_id ORDER BY time_epoch) AS resumed_epoch FROM m)
SELECT station_id, time_epoch AS last_epoch, time_epoch + {SILENCE} AS alert_epoch, resumed_epoch FROM n
WHERE coalesce(resumed_epoch, (SELECT max(time_epoch) FROM m)) - time_epoch > {SILENCE}
"""

UNLANDED_SQL = f"""
SELECT snapshot_id, station_id, polled_at FROM polls p
WHERE epoch_us(polled_at) <= (SELECT epoch_us(max(polled_at)) FROM polls) - {LANDING_TIME * 1_000_000} AND NOT EXISTS (
  SELECT 1 FROM snapshots s JOIN landed_files f USING (file_path)
  WHERE s.snapshot_id = p.snapshot_id AND epoch_us(f.modified_at) - epoch_us(p.polled_at) <= {LANDING_TIME * 1_000_000})
"""

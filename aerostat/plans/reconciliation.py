"""Jobs that join the project's steps: landing against the fetch log, backfills into a live store, and a whole run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.aqi import aqi_label
from aerostat.functions.time import time_to_epoch
from aerostat.model import forest
from aerostat.operators import flatten as fl
from aerostat.operators.series import latest_by
from aerostat.plans import collector, producer, training
from aerostat.schemas import OBS_COLUMNS, STORE_COLUMNS
from aerostat.sources import landing, store, tables

# How old an air reading may be, in seconds, to stand in for a lost one.
SOURCE_AGE = 3600

def reconcile_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: whether it landed, in how many files, and whether with the readings that were fetched.

    Snapshots without a poll count if their time lies within the fetch log's.
    Equal readings of a snapshot count once.
    """
    polls, snapshots = tables.read_table(spark, data_dir, "polls"), tables.snapshots(spark, data_dir)
    first, last = polls.agg(F.min(time_to_epoch("polled_at")), F.max(time_to_epoch("polled_at"))).first()
    logged = polls.select("snapshot_id", F.lit(1).alias("logged"), F.lit(None).cast("string").alias("file_path"))
    seen = snapshots.select("snapshot_id", F.lit(0).alias("logged"), "file_path",
                            F.coalesce(F.col("timestamp").between(first, last), F.lit(False)).alias("within"))
    ids = logged.withColumn("within", F.lit(False)).unionByName(seen).groupBy("snapshot_id").agg(
        F.max("logged").alias("logged"), F.max("within").alias("within"), F.count_distinct("file_path").alias("files"),
    ).filter("logged = 1 OR within")
    reading = ["snapshot_id", "pos", *OBS_COLUMNS]
    fetched = producer.flatten_responses_rows(polls.withColumnRenamed("snapshot_id", "response_id")).withColumnRenamed(
        "response_id", "snapshot_id").select(*reading, F.lit(1).alias("fetched"), F.lit(0).alias("landed"))
    landed = fl.flatten(snapshots, with_pos=True).select(*reading, F.lit(0).alias("fetched"), F.lit(1).alias("landed"))
    readings = fetched.union(landed).groupBy(*reading).agg(F.max("fetched").alias("fetched"), F.max("landed").alias("landed"))
    counts = readings.groupBy("snapshot_id").agg(
        F.sum("fetched").alias("fetched"), F.sum("landed").alias("landed"), F.max(F.col("fetched") != F.col("landed")).alias("altered"))
    status = (F.when(F.col("files") == 0, "not landed").when(F.col("logged") == 0, "not fetched")
              .when(F.col("altered"), "altered").otherwise("ok"))
    return ids.join(counts, "snapshot_id", "left").select(
        "snapshot_id", "files", F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"), status.alias("status"))


RECOVER_LOST_READINGS_SQL = f"""
WITH lost AS (
  SELECT DISTINCT snapshot_id, file_path, "timestamp" AS time_epoch, weather.main.temp AS temp, weather.main.humidity AS humidity,
         weather.main.pressure AS pressure, weather.wind.speed AS wind_speed, weather.clouds."all" AS cloudiness, weather.id AS station_id
  FROM snapshots WHERE coalesce(len(air.list), 0) = 0)
SELECT l.snapshot_id, l.file_path, l.time_epoch, l.temp, l.humidity, l.pressure, l.wind_speed, l.cloudiness,
       f.aqi, f.pm2_5, f.pm10, f.co, f.no2, f.o3, l.station_id, f.snapshot_id AS source_id
FROM lost l JOIN ({collector.FIRST_READING_SQL}) f
  ON f.station_id = l.station_id AND f.time_epoch BETWEEN l.time_epoch - {SOURCE_AGE} AND l.time_epoch
WHERE l.cloudiness IS NOT NULL AND {" AND ".join(f"l.{c} IS NOT NULL AND NOT isnan(l.{c})" for c in ("temp", "humidity", "pressure", "wind_speed"))}
QUALIFY row_number() OVER (PARTITION BY l.snapshot_id, l.file_path
                           ORDER BY f.time_epoch DESC, f.snapshot_id DESC, f.file_path DESC) = 1
"""


def recover_lost_readings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Polls without an air response, completed with their station's latest air reading of the hour before.

    The rows go to a table of their own, apart from measured ones. Polls and
    readings are put in one order in stretches of an hour, and the latest
    reading is carried along, so the work grows with the rows, however many
    fall into one hour, and no task gets all of a busy station's.
    """
    snapshots = tables.snapshots(spark, data_dir)
    weather = fl.project_weather(snapshots.filter(F.coalesce(F.size("air.list"), F.lit(0)) <= 0), keep=("snapshot_id", "file_path"))
    lost = fl.drop_incomplete(weather, ["time_epoch", *fl.WEATHER_PATHS]).filter("station_id IS NOT NULL").distinct()
    kept = ["snapshot_id", "file_path", "time_epoch", *fl.WEATHER_PATHS, "station_id"]
    hour = F.floor(F.col("time_epoch") / SOURCE_AGE)
    asked = lost.select(*kept, F.explode(F.array(hour - 1, hour)).alias("stretch"), F.lit(True).alias("is_lost"))
    sources = fl.first_reading(snapshots).filter("station_id IS NOT NULL").select(
        "station_id", "time_epoch", hour.alias("stretch"), F.lit(False).alias("is_lost"),
        F.struct(F.col("time_epoch"), F.col("snapshot_id"), F.col("file_path"), *fl.READING_FIELDS).alias("reading"))
    # At one time, readings come before lost polls.
    so_far = Window.partitionBy("station_id", "stretch").orderBy("time_epoch", "is_lost").rowsBetween(Window.unboundedPreceding, 0)
    known = asked.unionByName(sources, allowMissingColumns=True).withColumn("source", F.max("reading").over(so_far))
    near = known.filter(F.col("is_lost") & (F.col("time_epoch") - F.col("source.time_epoch") <= SOURCE_AGE))
    latest = near.groupBy("snapshot_id", "file_path").agg(F.max("source").alias("source"), *[F.first(c).alias(c) for c in kept[2:]])
    rows = latest.select(*kept[:-1], *[F.col(f"source.{c}").alias(c) for c in fl.READING_FIELDS], "station_id",
                         F.col("source.snapshot_id").alias("source_id"))
    return store.write_table(spark, rows, table_path or scratch_path(spark, "recovered"))


def fetch_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs in order on fetched responses: land, collect, train, score, and show each station's latest prediction."""
    root, observations, history, model = (scratch_path(spark, f"run/{name}") for name in ("landing", "store", "history", "model"))
    producer.land_snapshots(spark, data_dir, f"{root}/landing")
    collector.collect_landing(spark, root, observations)
    forest.save(forest.fit(store.scan_store(spark, observations)), model)
    scored = training.score_with_forecast(forest.load(spark, model), fl.first_reading(landing.read_snapshots(spark, root)))
    store.append(training.history_records(scored), history)
    rows = store.read(spark, history)
    latest = latest_by(rows, ["station_id"], ["time_epoch", "aqi"], ["time_epoch", "aqi", "pred_aqi", "forecast_10min"])
    counts = rows.groupBy(F.col("station_id").alias("counted_id")).agg(F.count(F.lit(1)).alias("scored"))
    return latest.join(counts, F.col("station_id").eqNullSafe(F.col("counted_id"))).select(
        "station_id", "scored", "time_epoch", "aqi", "pred_aqi", "forecast_10min", aqi_label("pred_aqi").alias("pred_label"))


def backfill_responses(spark: SparkSession, responses: DataFrame, store_path: str) -> DataFrame:
    """Append what raw responses hold to a store that streams may feed too; the rows have no snapshot id."""
    rows = producer.flatten_responses_rows(responses).withColumn("snapshot_id", F.lit(None).cast("long"))
    return store.append(rows.select(*STORE_COLUMNS), store_path)

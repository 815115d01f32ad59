"""Observation-store jobs: scan, partition, roll up, summarise, merge latest readings.

The store is append-only and overlapping collector runs repeat rows, so
reports that describe readings first remove rows equal in all 14 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.plans.collector import _CANDIDATES_SQL, _complete_sql
from aerostat.functions.time import utc_day
from aerostat.operators import flatten as fl
from aerostat.operators.series import dedupe
from aerostat.schemas import STORE_COLUMNS
from aerostat.sources import store, tables

OBSERVATION_STORE_SCAN_SQL = f"SELECT {', '.join(STORE_COLUMNS)} FROM observations"


def observation_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's read of the store, failing on a missing or mistyped flat column."""
    return store.scan_store(spark, tables.table_path(data_dir, "observations"))


PARTITION_OBSERVATIONS_BY_DAY_SQL = f"""
SELECT {', '.join(STORE_COLUMNS)}, (TIMESTAMP '1970-01-01' + to_seconds(time_epoch))::DATE AS day
FROM observations
"""


def partition_observations_by_day(spark: SparkSession, data_dir: str,
                                  target: str | None = None) -> DataFrame:
    """Write the store partitioned by UTC day of poll time and read it back."""
    obs = tables.observations(spark, data_dir).select(*STORE_COLUMNS)
    return store.write_by_day(spark, obs, target or scratch_path(spark, "observations_by_day"))


DAILY_STATION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM observations WHERE station_id IS NOT NULL)
SELECT station_id, (TIMESTAMP '1970-01-01' + to_seconds(time_epoch))::DATE AS day,
       count(*) AS readings, avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(pm2_5) AS pm2_5_mean, max(pm2_5) AS pm2_5_max, max(aqi) AS aqi_max
FROM d GROUP BY ALL
"""


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily roll-up per station of the de-duplicated store."""
    obs = tables.observations(spark, data_dir).filter(F.col("station_id").isNotNull())
    distinct = dedupe(obs.select(*STORE_COLUMNS))
    return distinct.groupBy("station_id", utc_day("time_epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("temp_mean"), F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
        F.avg("pm2_5").alias("pm2_5_mean"), F.max("pm2_5").alias("pm2_5_max"),
        F.max("aqi").alias("aqi_max"),
    )


# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 1000


def pollutant_quantiles_approx(spark: SparkSession, data_dir: str,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 and PM10 per station.

    ``percentile_approx`` keeps a mergeable sketch per station: map tasks build
    partial sketches and only those are shuffled, so a hot station costs no
    more than a small one. Each result is one of the station's values, with
    rank error at most ``n / accuracy``.
    """
    obs = tables.observations(spark, data_dir).filter(F.col("station_id").isNotNull())
    distinct = dedupe(obs.select(*STORE_COLUMNS))
    qs = F.array(F.lit(0.5), F.lit(0.95))
    agg = distinct.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm2_5", qs, accuracy).alias("p25"),
        F.percentile_approx("pm10", qs, accuracy).alias("p10"),
    )
    return agg.select("station_id", "n",
                      F.col("p25")[0].alias("pm2_5_p50"), F.col("p25")[1].alias("pm2_5_p95"),
                      F.col("p10")[0].alias("pm10_p50"), F.col("p10")[1].alias("pm10_p95"))


LABEL_DISTRIBUTION_SQL = """
SELECT aqi, sum(c) AS rows, count(*) AS distinct_rows,
       count(DISTINCT station_id) AS stations
FROM (SELECT *, count(*) AS c FROM observations GROUP BY ALL) GROUP BY aqi
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels of the store: rows, distinct rows and stations per class.

    One aggregate over whole rows gives each distinct row and its repeat
    count; the per-label totals then come from those.
    """
    obs = tables.observations(spark, data_dir).select(*STORE_COLUMNS)
    per_row = obs.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return per_row.groupBy("aqi").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("station_id").alias("stations"),
    )


UPSERT_LATEST_READINGS_SQL = f"""
WITH n AS (
  SELECT station_id, time_epoch, snapshot_id, aqi, pm2_5, 'new' AS source, 1 AS pri, pos
  FROM ({_CANDIDATES_SQL}) WHERE {_complete_sql()} AND station_id IS NOT NULL
), e AS (
  SELECT station_id, time_epoch, snapshot_id, aqi, pm2_5, 'existing' AS source, 0 AS pri, 0 AS pos
  FROM observations WHERE station_id IS NOT NULL
), a AS (SELECT * FROM n UNION ALL SELECT * FROM e)
SELECT station_id, time_epoch, snapshot_id, aqi, pm2_5, source FROM a
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY time_epoch DESC, snapshot_id DESC, pri DESC, pos ASC) = 1
"""


def merge_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per station: the latest of the existing table and a new batch.

    Ordered by (time_epoch, snapshot_id); on equal keys a new-batch row beats
    an existing one, and within the batch the smallest list position wins.
    A partial ``max`` over one struct per station does the merge, so a hot
    station is reduced map-side.
    """
    e = existing.filter(F.col("station_id").isNotNull()).select(
        "station_id", "time_epoch", "snapshot_id", "aqi", "pm2_5",
        F.lit(0).alias("pri"), F.lit(0).alias("neg_pos"))
    n = batch.filter(F.col("station_id").isNotNull()).select(
        "station_id", "time_epoch", "snapshot_id", "aqi", "pm2_5",
        F.lit(1).alias("pri"), (-F.col("pos")).alias("neg_pos"))
    both = e.unionByName(n)
    best = both.groupBy("station_id").agg(F.max(F.struct(
        "time_epoch", "snapshot_id", "pri", "neg_pos", "aqi", "pm2_5")).alias("b"))
    return best.select(
        "station_id", F.col("b.time_epoch").alias("time_epoch"), F.col("b.snapshot_id").alias("snapshot_id"),
        F.col("b.aqi").alias("aqi"), F.col("b.pm2_5").alias("pm2_5"),
        F.when(F.col("b.pri") == 1, F.lit("new")).otherwise(F.lit("existing")).alias("source"))


LATEST_READINGS_COLUMNS = ["station_id", "time_epoch", "snapshot_id", "aqi", "pm2_5", "source"]


def landed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's flatten of the landed snapshots, with list positions."""
    return fl.flatten(tables.snapshots(spark, data_dir), with_pos=True)


def upsert_latest(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of readings into the latest-readings table keyed by station.

    The table (created on the first merge) holds one row per station. Merging
    the same batch again leaves it unchanged: each batch row already holds
    its station's place, or lost to a greater one. Returns the table.
    """
    if store.exists(spark, table_path):
        existing = store.read(spark, table_path).withColumn("pos", F.lit(0))
    else:
        existing = batch.limit(0).select("station_id", "time_epoch", "snapshot_id", "aqi", "pm2_5", "pos")
    merged = merge_latest(existing, batch).select(*LATEST_READINGS_COLUMNS)
    return store.replace_table(spark, merged, table_path)

"""Collector jobs: landed snapshot documents to flat observation rows.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame built
from the tables in ``data_dir``. The ``*_SQL`` constants state the same result
in DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.aqi import class_name
from aerostat.operators import flatten as fl
from aerostat.operators.series import dedupe, greatest_by
from aerostat.schemas import OBS_COLUMNS, STORE_COLUMNS
from aerostat.sources import landing, store, tables

# DuckDB: every reading of every snapshot with its zero-based position.
_CANDIDATES_SQL = """
    SELECT s.snapshot_id, s.file_path, t.i::INTEGER AS pos,
           s."timestamp" AS time_epoch, s.weather.dt AS provider_time,
           s.weather.main.temp AS temp, s.weather.main.humidity AS humidity,
           s.weather.main.pressure AS pressure, s.weather.wind.speed AS wind_speed,
           s.weather.clouds."all" AS cloudiness,
           s.air.list[t.i + 1].dt AS reading_dt,
           s.air.list[t.i + 1].main.aqi AS aqi,
           s.air.list[t.i + 1].components.pm2_5 AS pm2_5,
           s.air.list[t.i + 1].components.pm10 AS pm10,
           s.air.list[t.i + 1].components.co AS co,
           s.air.list[t.i + 1].components.no2 AS no2,
           s.air.list[t.i + 1].components.o3 AS o3,
           s.weather.id AS station_id
    FROM snapshots s, range(coalesce(len(s.air.list), 0)) t(i)
"""


def _complete_sql(time_col: str = "time_epoch") -> str:
    parts = [f"{time_col} IS NOT NULL", "cloudiness IS NOT NULL", "aqi IS NOT NULL"]
    parts += [f"({c} IS NOT NULL AND NOT isnan({c}))"
              for c in ("temp", "humidity", "pressure", "wind_speed", "pm2_5", "pm10", "co", "no2", "o3")]
    return " AND ".join(parts)


PROJECT_WEATHER_SQL = """
SELECT snapshot_id, "timestamp" AS time_epoch, weather.main.temp AS temp,
       weather.main.humidity AS humidity, weather.main.pressure AS pressure,
       weather.wind.speed AS wind_speed, weather.clouds."all" AS cloudiness,
       weather.id AS station_id
FROM snapshots
"""


def project_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll time and five weather fields of every snapshot row as flat columns."""
    return fl.project_weather(tables.snapshots(spark, data_dir))


EXPLODE_AIR_READINGS_SQL = f"""
SELECT snapshot_id, file_path, pos, reading_dt, aqi FROM ({_CANDIDATES_SQL})
"""


def explode_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per air reading, with its list position; null or empty lists give none."""
    exploded = fl.explode_air(tables.snapshots(spark, data_dir), keep=("snapshot_id", "file_path"))
    return exploded.select("snapshot_id", "file_path", "pos",
                           F.col("reading.dt").alias("reading_dt"),
                           F.col("reading.aqi").alias("aqi"))


PROJECT_AIR_SQL = f"""
SELECT snapshot_id, pos, aqi, pm2_5, pm10, co, no2, o3 FROM ({_CANDIDATES_SQL})
"""


def project_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality index and five pollutants of every exploded reading."""
    return fl.project_air(fl.explode_air(tables.snapshots(spark, data_dir)))


DROP_INCOMPLETE_SQL = f"SELECT * FROM history WHERE {_complete_sql()}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose 12 observation columns are all present and not NaN."""
    return fl.drop_incomplete(tables.history(spark, data_dir))


COLLECT_OBSERVATIONS_SQL = f"""
SELECT {", ".join(OBS_COLUMNS)}, station_id, snapshot_id
FROM ({_CANDIDATES_SQL}) WHERE {_complete_sql()}
"""

COLLECT_PROVIDER_TIME_SQL = f"""
SELECT provider_time AS time_epoch, {", ".join(OBS_COLUMNS[1:])}, station_id, snapshot_id
FROM ({_CANDIDATES_SQL}) WHERE {_complete_sql("provider_time")}
"""


def collect_provider_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations timed by the provider clock; legacy snapshots count when complete."""
    return fl.flatten(tables.snapshots(spark, data_dir), clock=fl.PROVIDER_CLOCK)


def collect_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's flatten applied straight to the landed-snapshot table."""
    return fl.flatten(tables.snapshots(spark, data_dir))


_BAD_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL" + ("" if c in ("time_epoch", "cloudiness", "aqi") else f" OR isnan({c})")
    + f" THEN '{c}' END" for c in OBS_COLUMNS)

INCOMPLETE_READING_REJECTS_SQL = f"""
SELECT snapshot_id, file_path, pos, list_filter([{_BAD_SQL}], lambda x: x IS NOT NULL) AS bad_columns
FROM ({_CANDIDATES_SQL}) WHERE NOT ({_complete_sql()})
"""


def quarantine_path(spark: SparkSession, store_path: str | None, name: str) -> str:
    """``<store>_quarantine/<name>-<id>`` beside the store (or under the work folder)."""
    base = f"{store_path.rstrip('/')}_quarantine" if store_path else scratch_path(spark, "quarantine")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def incomplete_reading_rejects(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Quarantine the readings the collector drops, naming the missing columns.

    The rejects are written to a quarantine table beside the observation
    store at ``store_path`` (by default under the work folder) and read back.
    """
    rejects = fl.incomplete_readings(tables.snapshots(spark, data_dir))
    return store.write_table(spark, rejects, quarantine_path(spark, store_path, "incomplete_readings"))


SNAPSHOT_REJECTS_SQL = f"""
WITH good AS (
  SELECT DISTINCT snapshot_id, file_path FROM ({_CANDIDATES_SQL}) WHERE {_complete_sql()}
)
SELECT s.snapshot_id, s.file_path, s.weather.id AS station_id,
       CASE WHEN s.weather IS NULL THEN 'weather_missing'
            WHEN s.weather.cod IS NULL OR s.weather.cod <> 200 THEN 'weather_error'
            WHEN s.air IS NULL THEN 'air_missing'
            WHEN s.air.list IS NULL THEN 'list_missing'
            WHEN len(s.air.list) = 0 THEN 'list_empty'
            WHEN s."timestamp" IS NULL THEN 'no_poll_time'
            ELSE 'incomplete' END AS reason
FROM snapshots s
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.snapshot_id = s.snapshot_id AND g.file_path = s.file_path)
"""


def snapshot_rejects(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Quarantine snapshot documents that give no observation, with the first reason.

    Written to a quarantine table beside the store (by default under the
    work folder) and read back.
    """
    rejects = fl.snapshot_rejects(tables.snapshots(spark, data_dir))
    return store.write_table(spark, rejects, quarantine_path(spark, store_path, "snapshot_rejects"))


FEATURE_ROWS_SQL = """
SELECT time_epoch::DOUBLE AS time_epoch, temp, humidity, pressure, wind_speed,
       cloudiness::DOUBLE AS cloudiness, pm2_5, pm10, co, no2, o3, station_id, snapshot_id
FROM observations
"""


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows: poll time and the ten features as doubles, without the label."""
    return fl.feature_rows(tables.observations(spark, data_dir))


FIRST_READING_SQL = f"""
WITH c AS (SELECT * FROM ({_CANDIDATES_SQL}) WHERE {_complete_sql()}),
     f AS (SELECT snapshot_id, file_path, min(pos) AS pos FROM c GROUP BY ALL)
SELECT DISTINCT c.snapshot_id, c.file_path, c.pos, {", ".join("c." + x for x in OBS_COLUMNS)}, c.station_id
FROM c JOIN f USING (snapshot_id, file_path, pos)
"""


def first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed document's first complete reading, the one the dashboard scores."""
    return fl.first_reading(tables.snapshots(spark, data_dir))


SOURCE_FILE_NAME_SQL = """
SELECT snapshot_id, regexp_extract(file_path, '[^/]*$') AS file_name FROM snapshots
"""


def source_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base name of the landing file each snapshot row came from."""
    snaps = tables.snapshots(spark, data_dir)
    return snaps.select("snapshot_id", F.regexp_extract("file_path", r"[^/]*$", 0).alias("file_name"))


DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"


def dedupe_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Replace the observation store at ``store_path`` with its distinct rows.

    Rows equal in all 14 columns (null equal to null, NaN to NaN) are kept
    once; rows that differ anywhere, such as two readings of one snapshot,
    all stay.
    """
    rows = store.scan_store(spark, store_path)
    return store.replace_table(spark, dedupe(rows), store_path)


LATEST_AQI_PER_STATION_SQL = f"""
SELECT station_id, time_epoch, snapshot_id, pos, aqi,
       CASE aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate'
                WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END AS aqi_label,
       pm2_5
FROM ({_CANDIDATES_SQL})
WHERE {_complete_sql()} AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id
                           ORDER BY time_epoch DESC, snapshot_id DESC, pos DESC) = 1
"""


def latest_aqi_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest complete reading from the landed snapshots, labelled.

    "Latest" is the greatest (poll time, snapshot id, list position); a
    partial ``max`` per station keeps a hot station's work spread over the map
    tasks.
    """
    rows = fl.flatten(tables.snapshots(spark, data_dir), with_pos=True)
    rows = rows.filter(F.col("station_id").isNotNull())
    latest = greatest_by(rows, ["station_id"], ["time_epoch", "snapshot_id", "pos"], ["aqi", "pm2_5"])
    return latest.select("station_id", "time_epoch", "snapshot_id", "pos", "aqi",
                         class_name("aqi").alias("aqi_label"), "pm2_5")


def collect_landing(spark: SparkSession, landing_root: str, store_path: str) -> DataFrame:
    """Collector job: flatten every landed ``*.json`` document and append it to the store.

    Reads the landing folder with the declared nested schema, drops
    incomplete readings and appends the rest, without de-duplication, to the
    Parquet observation store. An empty or missing folder appends nothing.
    Returns the appended rows.
    """
    rows = fl.flatten(landing.read_snapshots(spark, landing_root)).select(*STORE_COLUMNS)
    return store.append(rows, store_path)

"""Monitoring jobs over landed snapshots: clocks, outages, station directory.

Each snapshot id counts once (its copies carry the same values). Grouping is
per station; aggregates combine map-side, and ordered comparisons use
:func:`aerostat.operators.ordered.with_previous`, which splits a station's
series into time buckets instead of sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.json import usable
from aerostat.functions.time import epoch_to_time
from aerostat.operators.flatten import first_complete_element, flatten
from aerostat.operators.ordered import with_previous
from aerostat.plans.collector import FIRST_READING_SQL, SNAPSHOT_REJECTS_SQL
from aerostat.plans.files import MAX_LANDING_DELAY
from aerostat.plans.producer import _usable_sql
from aerostat.sources import tables

# Width in seconds of the poll-time buckets that split a station's series.
SERIES_BUCKET_SECONDS = 3600


def _clocked(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot id with station, poll time and provider time all present."""
    rows = snapshots.select(
        F.col("weather.id").alias("station_id"), "snapshot_id",
        F.col("timestamp").alias("polled"), F.col("weather.dt").alias("provider_time"),
    ).filter(F.col("station_id").isNotNull() & F.col("polled").isNotNull()
             & F.col("provider_time").isNotNull())
    return rows.dropDuplicates(["station_id", "snapshot_id"])


PROVIDER_CLOCK_LAG_SQL = """
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) weather.id AS station_id, snapshot_id,
         "timestamp" - weather.dt AS lag
  FROM snapshots
  WHERE weather.id IS NOT NULL AND "timestamp" IS NOT NULL AND weather.dt IS NOT NULL
)
SELECT station_id, count(DISTINCT snapshot_id) AS snapshots, min(lag) AS lag_min,
       max(lag) AS lag_max, avg(lag)::DOUBLE AS lag_mean,
       count(*) FILTER (WHERE lag < 0) AS ahead
FROM s GROUP BY station_id
"""


def provider_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how far provider time trails poll time (negative when ahead)."""
    rows = _clocked(tables.snapshots(spark, data_dir))
    lag = F.col("polled") - F.col("provider_time")
    return rows.withColumn("lag", lag).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("lag").alias("lag_min"),
        F.max("lag").alias("lag_max"),
        F.avg("lag").cast("double").alias("lag_mean"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("bigint").alias("ahead"),
    )


PROVIDER_CLOCK_REGRESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) weather.id AS station_id, snapshot_id,
         "timestamp" AS polled, weather.dt AS dt
  FROM snapshots
  WHERE weather.id IS NOT NULL AND "timestamp" IS NOT NULL AND weather.dt IS NOT NULL
), p AS (
  SELECT *, lag(dt) OVER (PARTITION BY station_id ORDER BY polled, snapshot_id) AS prev_dt FROM s
)
SELECT station_id, count(*) AS snapshots,
       count(*) FILTER (WHERE dt < prev_dt) AS regressions,
       coalesce(max(prev_dt - dt) FILTER (WHERE dt < prev_dt), 0) AS max_step_back
FROM p GROUP BY station_id
"""


def provider_clock_regressions(spark: SparkSession, data_dir: str,
                               bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Per station: how often provider time steps backwards between consecutive polls."""
    rows = _clocked(tables.snapshots(spark, data_dir))
    bucket = F.floor(F.col("polled") / F.lit(bucket_seconds))
    paired = with_previous(rows, ["station_id"], ["polled", "snapshot_id"], ["provider_time"], bucket)
    back = F.col("prev_provider_time") - F.col("provider_time")
    is_reg = F.coalesce(back > 0, F.lit(False))
    return paired.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.when(is_reg, 1).otherwise(0)).cast("bigint").alias("regressions"),
        F.coalesce(F.max(F.when(is_reg, back)), F.lit(0)).cast("bigint").alias("max_step_back"),
    )


# A station silent for longer than this many seconds is reported as an outage.
MIN_GAP_SECONDS = 3600

POLL_GAP_REPORT_SQL = f"""
WITH t AS (
  SELECT DISTINCT weather.id AS station_id, "timestamp" AS ts FROM snapshots
  WHERE weather.id IS NOT NULL AND "timestamp" IS NOT NULL
), p AS (
  SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t
)
SELECT station_id, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM p WHERE gap_end - gap_start > {MIN_GAP_SECONDS}
"""


def poll_gap_report(spark: SparkSession, data_dir: str, min_gap: int = MIN_GAP_SECONDS,
                    bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Outages: consecutive distinct poll times of a station more than ``min_gap`` apart."""
    snaps = tables.snapshots(spark, data_dir)
    polls = snaps.select(F.col("weather.id").alias("station_id"), F.col("timestamp").alias("ts")) \
        .filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    bucket = F.floor(F.col("ts") / F.lit(bucket_seconds))
    paired = with_previous(polls, ["station_id"], ["ts"], ["ts"], bucket)
    gap = F.col("ts") - F.col("prev_ts")
    return paired.filter(gap > min_gap).select(
        "station_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        gap.alias("gap_seconds"))


STATION_DIRECTORY_SQL = """
WITH n AS (
  SELECT weather.id AS station_id, trim(weather.name) AS name, count(*) AS c
  FROM snapshots WHERE weather.id IS NOT NULL AND weather.name IS NOT NULL GROUP BY ALL
), best AS (
  SELECT station_id, name FROM n
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY c DESC, name) = 1
)
SELECT s.station_id, b.name, s.snapshots, s.first_poll, s.last_poll
FROM (SELECT weather.id AS station_id, count(DISTINCT snapshot_id) AS snapshots,
             min("timestamp") AS first_poll, max("timestamp") AS last_poll
      FROM snapshots WHERE weather.id IS NOT NULL GROUP BY 1) s
LEFT JOIN best b USING (station_id)
"""


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station: its most frequent trimmed name, snapshot count, first and last poll.

    Name counts come from a (station, name) aggregate; the winner per station
    is a ``min_by`` over (-count, name), so ties go to the smallest name.
    """
    snaps = tables.snapshots(spark, data_dir).select(
        F.col("weather.id").alias("station_id"), F.trim(F.col("weather.name")).alias("name"),
        "snapshot_id", "timestamp",
    ).filter(F.col("station_id").isNotNull())
    names = snaps.filter(F.col("name").isNotNull()).groupBy("station_id", "name") \
        .agg(F.count(F.lit(1)).alias("c"))
    best = names.groupBy("station_id").agg(
        F.min_by("name", F.struct((-F.col("c")).alias("nc"), F.col("name"))).alias("name"))
    stats = snaps.groupBy("station_id").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.min("timestamp").alias("first_poll"),
        F.max("timestamp").alias("last_poll"),
    )
    return stats.join(best, "station_id", "left").select(
        "station_id", "name", "snapshots", "first_poll", "last_poll")


_STATION_HEALTH_TEMPLATE = """
WITH polls AS (
  SELECT station_id, count(*) AS polls,
         count(*) FILTER (WHERE NOT ({usable_w} AND {usable_a})) AS failed_polls
  FROM responses GROUP BY station_id
), snaps AS (
  SELECT weather.id AS station_id, count(DISTINCT snapshot_id) AS snapshots
  FROM snapshots WHERE weather.id IS NOT NULL GROUP BY 1
), rej AS (
  SELECT station_id, count(*) AS rejected FROM ({rejects}) WHERE station_id IS NOT NULL GROUP BY 1
), late AS (
  SELECT s.weather.id AS station_id, count(*) AS late_landed
  FROM snapshots s JOIN landed_files l USING (file_path)
  WHERE s.weather.id IS NOT NULL AND s."timestamp" IS NOT NULL
    AND epoch_us(l.modified_at) - s."timestamp" * 1000000 > {max_delay}::BIGINT * 1000000
  GROUP BY 1
), t AS (
  SELECT DISTINCT weather.id AS station_id, "timestamp" AS ts FROM snapshots
  WHERE weather.id IS NOT NULL AND "timestamp" IS NOT NULL
), gaps AS (
  SELECT station_id, max(ts - prev) AS longest_gap FROM (
    SELECT station_id, ts, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev FROM t) GROUP BY 1
)
SELECT station_id, coalesce(polls, 0) AS polls, coalesce(failed_polls, 0) AS failed_polls,
       coalesce(snapshots, 0) AS snapshots, coalesce(rejected, 0) AS rejected,
       coalesce(late_landed, 0) AS late_landed, longest_gap
FROM polls FULL JOIN snaps USING (station_id) FULL JOIN rej USING (station_id)
     FULL JOIN late USING (station_id) FULL JOIN gaps USING (station_id)
"""


def station_health_report(spark: SparkSession, data_dir: str,
                          max_delay: int = MAX_LANDING_DELAY, bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Every problem of a station in one row: failed polls, rejected and late snapshots, longest outage.

    One row per station seen in the responses or the snapshots: polls and
    polls without two usable responses; distinct snapshots landed; snapshot
    rows that gave no observation; snapshot rows landed more than
    ``max_delay`` seconds after their poll; and the longest stretch between
    consecutive distinct poll times (null with fewer than two polls). Each
    part is a per-station aggregate (distinct snapshots and rejected rows
    from one pass), joined on the station key.
    """
    responses = tables.responses(spark, data_dir)
    ok = usable("weather_status", "weather_body") & usable("air_status", "air_body")
    polls = responses.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("failed_polls"))

    snaps = tables.snapshots(spark, data_dir)
    stationed = snaps.filter(F.col("weather.id").isNotNull())
    gives_none = ~F.coalesce(first_complete_element().isNotNull(), F.lit(False))
    landed = stationed.groupBy(F.col("weather.id").alias("station_id")).agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.sum(F.when(gives_none, 1).otherwise(0)).cast("bigint").alias("rejected"))

    files = tables.landed_files(spark, data_dir).select("file_path", "modified_at")
    timed = stationed.filter(F.col("timestamp").isNotNull()) \
        .select(F.col("weather.id").alias("station_id"), "file_path", "timestamp")
    delay_us = F.unix_micros("modified_at") - F.col("timestamp") * F.lit(1_000_000)
    late = timed.join(files, "file_path").filter(delay_us > F.lit(max_delay * 1_000_000)) \
        .groupBy("station_id").agg(F.count(F.lit(1)).alias("late_landed"))

    times = timed.select("station_id", F.col("timestamp").alias("ts")).distinct()
    paired = with_previous(times, ["station_id"], ["ts"], ["ts"], F.floor(F.col("ts") / F.lit(bucket_seconds)))
    gaps = paired.groupBy("station_id").agg(F.max(F.col("ts") - F.col("prev_ts")).alias("longest_gap"))

    report = polls.join(landed, "station_id", "full") \
        .join(late, "station_id", "full").join(gaps, "station_id", "full")
    zero = F.lit(0).cast("bigint")
    return report.select(
        "station_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("polls", "failed_polls", "snapshots", "rejected", "late_landed")],
        "longest_gap")


def _health_sql() -> str:
    return (_STATION_HEALTH_TEMPLATE
            .replace("{usable_w}", _usable_sql("weather_status", "weather_body"))
            .replace("{usable_a}", _usable_sql("air_status", "air_body"))
            .replace("{rejects}", SNAPSHOT_REJECTS_SQL)
            .replace("{max_delay}", str(MAX_LANDING_DELAY)))


STATION_HEALTH_REPORT_SQL = _health_sql()


_AQI_CLASS_TRANSITIONS_TEMPLATE = """
WITH c AS ({first_readings}),
s AS (SELECT DISTINCT station_id, snapshot_id, time_epoch, aqi FROM c WHERE station_id IS NOT NULL),
p AS (SELECT station_id, aqi, lag(aqi) OVER (PARTITION BY station_id ORDER BY time_epoch, snapshot_id) AS prev FROM s)
SELECT station_id, prev AS from_aqi, aqi AS to_aqi, count(*) AS transitions
FROM p WHERE prev IS NOT NULL GROUP BY ALL
"""


def aqi_class_transitions(spark: SparkSession, data_dir: str,
                          bucket_seconds: int = SERIES_BUCKET_SECONDS) -> DataFrame:
    """Per station, how often the actual class goes from one value to the next between polls.

    Each snapshot's first complete reading counts once (re-landed copies
    carry the same values); consecutive snapshots of a station, ordered by
    (poll time, snapshot id), form one transition, including staying in the
    same class. One row per (station_id, from_aqi, to_aqi) with its count.
    """
    readings = flatten(tables.snapshots(spark, data_dir), with_pos=True) \
        .filter(F.col("station_id").isNotNull())
    first = readings.groupBy("station_id", "snapshot_id") \
        .agg(F.min(F.struct("pos", "time_epoch", "aqi")).alias("r"))
    rows = first.select("station_id", "snapshot_id", F.col("r.time_epoch").alias("time_epoch"),
                        F.col("r.aqi").alias("aqi"))
    bucket = F.floor(F.col("time_epoch") / F.lit(bucket_seconds))
    paired = with_previous(rows, ["station_id"], ["time_epoch", "snapshot_id"], ["aqi"], bucket)
    return paired.filter(F.col("prev_aqi").isNotNull()) \
        .groupBy("station_id", F.col("prev_aqi").alias("from_aqi"), F.col("aqi").alias("to_aqi")) \
        .agg(F.count(F.lit(1)).alias("transitions"))


AQI_CLASS_TRANSITIONS_SQL = _AQI_CLASS_TRANSITIONS_TEMPLATE.replace("{first_readings}", FIRST_READING_SQL)


STATION_NAME_CHANGES_SQL = """
WITH n AS (
  SELECT weather.id AS station_id, trim(weather.name) AS name, count(*) AS rows,
         min("timestamp") AS first_poll, max("timestamp") AS last_poll
  FROM snapshots WHERE weather.id IS NOT NULL AND weather.name IS NOT NULL GROUP BY ALL
)
SELECT station_id, name, rows, first_poll, last_poll,
       count(*) OVER (PARTITION BY station_id) AS names
FROM n
"""


def station_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trimmed name each station reported, to spot renamed or mislabelled stations.

    One row per (station, trimmed name, case kept): snapshot rows with that
    name, first and last poll time under it, and ``names`` = how many
    different names the station reported. Counts come from a partial
    aggregate; the per-station count runs over those few rows only.
    """
    snaps = tables.snapshots(spark, data_dir).select(
        F.col("weather.id").alias("station_id"), F.trim(F.col("weather.name")).alias("name"), "timestamp",
    ).filter(F.col("station_id").isNotNull() & F.col("name").isNotNull())
    per_name = snaps.groupBy("station_id", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_poll"),
        F.max("timestamp").alias("last_poll"))
    names = per_name.groupBy("station_id").agg(F.count(F.lit(1)).alias("names"))
    return per_name.join(names, "station_id").select(
        "station_id", "name", "rows", "first_poll", "last_poll", "names")


LANDING_VOLUME_BY_HOUR_SQL = """
WITH j AS (
  SELECT l.modified_at, s."timestamp" AS polled,
         floor((epoch_us(l.modified_at) - s."timestamp" * 1000000) / 1000000)::BIGINT AS delay
  FROM snapshots s JOIN landed_files l USING (file_path)
)
SELECT TIMESTAMP '1970-01-01' + to_seconds((epoch_us(modified_at) // 3600000000) * 3600) AS hour,
       count(*) AS documents, count(polled) AS with_poll_time,
       avg(delay)::DOUBLE AS mean_delay, max(delay) AS max_delay
FROM j GROUP BY 1
"""


def landing_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents landed per UTC hour with their landing delay, to size triggers and spot backlogs.

    Snapshot rows (repeats included) are matched to their file's listing;
    ``hour`` is the start of the UTC hour of the file's modification time.
    ``mean_delay`` and ``max_delay`` are whole seconds from poll time to
    landing, over rows with a poll time.
    """
    snaps = tables.snapshots(spark, data_dir).select("file_path", F.col("timestamp").alias("polled"))
    files = tables.landed_files(spark, data_dir).select("file_path", "modified_at")
    joined = snaps.join(files, "file_path")
    micros = F.unix_micros("modified_at")
    delay = F.floor((micros - F.col("polled") * F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
    hour = epoch_to_time(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3600))
    return joined.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("polled").alias("with_poll_time"),
        F.avg(delay).cast("double").alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )

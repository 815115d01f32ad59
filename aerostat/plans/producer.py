"""Producer jobs over raw fetched responses.

Each poll fetches a weather and an air response. A response is kept only when
its status is 200 and its body is a whole JSON object; anything else is
replaced by ``{}`` so that a failed poll is still landed, not dropped. The
landed document is ``{timestamp, weather, air}`` with the poll time in whole
seconds; the legacy form has no ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.json import guarded, is_json_object, one_line, usable
from aerostat.functions.time import time_to_epoch
from aerostat.operators import flatten as fl
from aerostat.schemas import AIR_SCHEMA, OBS_COLUMNS, WEATHER_SCHEMA
from aerostat.sources import landing, store, tables

ENDPOINTS = ("weather", "air")

# DuckDB form of a usable body: status 200 and the whole text one JSON object.
# DuckDB's parser rejects a bare NaN, so NaN tokens are swapped for a number
# before the check only.
def _usable_sql(status: str, body: str) -> str:
    fixed = f"regexp_replace({body}, '(:\\s*)-?NaN\\b', '\\10', 'g')"
    return (f"coalesce({status} = 200 AND CASE WHEN json_valid({fixed}) "
            f"THEN json_type({fixed}) = 'OBJECT' ELSE false END, false)")


def _nan_marked_sql(body: str) -> str:
    """DuckDB: bare NaN tokens turned into the string "NaN" so the text parses."""
    return f"regexp_replace({body}, '(:\\s*)(-?)NaN\\b', '\\1\"\\2NaN\"', 'g')"


def _object_sql(b: str) -> str:
    return f"CASE WHEN json_valid({b}) THEN json_type({b}) = 'OBJECT' ELSE false END"


def _field_sql(b: str, path: str, kind: str) -> str:
    """DuckDB: a declared field read permissively, as the Spark JSON reader does.

    Integers read as doubles; a fraction is not an int; text is null, except
    the NaN marker; anything in an unparseable document is null.
    """
    t = f"json_type({b}, '{path}')"
    v = f"({b} ->> '{path}')"
    if kind == "double":
        expr = (f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN {v}::DOUBLE "
                f"WHEN {t} = 'VARCHAR' AND {v} IN ('NaN', '-NaN') THEN 'NaN'::DOUBLE END")
    else:
        cast = "INTEGER" if kind == "int" else "BIGINT"
        expr = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({v} AS {cast}) END"
    return f"CASE WHEN {_object_sql(b)} THEN {expr} END"


def response_guard_frame(responses: DataFrame) -> DataFrame:
    """Two rows per response, one per endpoint, with the guarded document."""
    pairs = F.array(*[
        F.struct(F.lit(e).alias("endpoint"), F.col(f"{e}_status").alias("status"),
                 F.col(f"{e}_body").alias("body"))
        for e in ENDPOINTS
    ])
    rows = responses.select("response_id", F.inline(pairs))
    return rows.select("response_id", "endpoint", "status",
                       usable("status", "body").alias("accepted"),
                       guarded("status", "body").alias("doc"))


RESPONSE_GUARD_SQL = f"""
SELECT response_id, 'weather' AS endpoint, weather_status AS status,
       {_usable_sql('weather_status', 'weather_body')} AS accepted,
       CASE WHEN {_usable_sql('weather_status', 'weather_body')} THEN weather_body ELSE '{{}}' END AS doc
FROM responses
UNION ALL
SELECT response_id, 'air', air_status, {_usable_sql('air_status', 'air_body')},
       CASE WHEN {_usable_sql('air_status', 'air_body')} THEN air_body ELSE '{{}}' END
FROM responses
"""


def response_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint response, with failed or unparseable bodies replaced by ``{}``."""
    return response_guard_frame(tables.responses(spark, data_dir))


def envelope(poll_seconds: Column | None, weather_doc: Column, air_doc: Column) -> Column:
    """JSON text ``{"timestamp": t, "weather": ..., "air": ...}``; no timestamp key when None.

    The guarded documents are JSON object texts already, so they are spliced
    in verbatim: every field value passes through unchanged.
    """
    parts = [F.lit("{")]
    if poll_seconds is not None:
        parts += [F.lit('"timestamp": '), poll_seconds.cast("string"), F.lit(", ")]
    parts += [F.lit('"weather": '), weather_doc, F.lit(', "air": '), air_doc, F.lit("}")]
    return F.concat(*parts)


def _poll_seconds() -> Column:
    return time_to_epoch("polled_at")


def snapshot_envelope_frame(responses: DataFrame, stamped: bool = True) -> DataFrame:
    """One snapshot document per response row, stamped or in the legacy form."""
    doc = envelope(_poll_seconds() if stamped else None,
                   guarded("weather_status", "weather_body"), guarded("air_status", "air_body"))
    return responses.select("response_id", "station_id", doc.alias("snapshot"))


def snapshot_envelope(spark: SparkSession, data_dir: str, stamped: bool = True) -> DataFrame:
    """One snapshot document per poll, stamped with the poll time (or legacy, unstamped)."""
    return snapshot_envelope_frame(tables.responses(spark, data_dir), stamped)


def land_snapshots_frame(responses: DataFrame) -> DataFrame:
    """Per response: poll time in whole seconds and both guarded documents."""
    return responses.select(
        "response_id", "station_id", _poll_seconds().alias("timestamp"),
        guarded("weather_status", "weather_body").alias("weather"),
        guarded("air_status", "air_body").alias("air"),
    )


def land_snapshots(spark: SparkSession, data_dir: str, landing_dir: str | None = None, stamped: bool = True) -> DataFrame:
    """Producer job: land one snapshot document per response as JSON, stamped with the poll time or in the legacy form.

    Failed responses are landed as ``{}`` rather than dropped. The documents
    go to ``landing_dir`` (by default a new folder under the work folder),
    which is created if missing. Each document takes one line of its file, so
    line breaks inside a body become blanks. Returns the landed rows.
    """
    rows = land_snapshots_frame(tables.responses(spark, data_dir))
    target = landing_dir or scratch_path(spark, "landing") + "/landing"
    docs = rows.select(envelope(F.col("timestamp") if stamped else None, one_line("weather"), one_line("air")).alias("document"))
    landing.land_documents(spark, docs, target)
    return rows


def land_legacy_snapshots(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Prototype producer job: land each pair of responses as a legacy document, without a poll time."""
    return land_snapshots(spark, data_dir, landing_dir, stamped=False).drop("timestamp")


def parse_weather_frame(responses: DataFrame) -> DataFrame:
    """Status-200 weather bodies parsed permissively against the declared fields."""
    ok = responses.filter((F.col("weather_status") == 200) & F.col("weather_body").isNotNull())
    w = F.when(is_json_object("weather_body"), F.from_json("weather_body", WEATHER_SCHEMA, {"mode": "PERMISSIVE"}))
    return ok.select("response_id", w.alias("w")).select(
        "response_id", F.col("w.dt").alias("dt"), F.col("w.id").alias("station"),
        F.col("w.main.temp").alias("temp"), F.col("w.main.humidity").alias("humidity"),
        F.col("w.main.pressure").alias("pressure"), F.col("w.wind.speed").alias("wind_speed"),
        F.col("w.clouds.all").alias("cloudiness"),
    )


def parse_snapshot_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 weather bodies read permissively with the declared fields only."""
    return parse_weather_frame(tables.responses(spark, data_dir))


def flatten_responses_rows(responses: DataFrame) -> DataFrame:
    """Complete observation candidates straight from raw responses."""
    both = responses.filter(usable("weather_status", "weather_body") & usable("air_status", "air_body"))
    parsed = both.select(
        "response_id", F.col("station_id").alias("poll_station"),
        _poll_seconds().alias("timestamp"),
        F.from_json("weather_body", WEATHER_SCHEMA, {"mode": "PERMISSIVE"}).alias("weather"),
        F.from_json("air_body", AIR_SCHEMA, {"mode": "PERMISSIVE"}).alias("air"),
    )
    rows = fl.drop_incomplete(fl.candidates(parsed, keep=("response_id", "poll_station")))
    return rows.select("response_id", "pos", *OBS_COLUMNS, F.col("poll_station").alias("station_id"))


def flatten_responses(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Backfill job: guard, parse, flatten and clean raw responses, appending to the store.

    The response id stands in for the snapshot id in the store. The rows are
    written once, with their list position as a further column.
    """
    rows = flatten_responses_rows(tables.responses(spark, data_dir))
    appended = store.append(
        rows.select(*OBS_COLUMNS, "station_id", F.col("response_id").alias("snapshot_id"), "pos"),
        store_path or scratch_path(spark, "observations"))
    return appended.select(F.col("snapshot_id").alias("response_id"), "pos", *OBS_COLUMNS, "station_id")


RESPONSE_FAILURE_SUMMARY_SQL = f"""
SELECT station_id, count(*) AS polls,
       count(*) FILTER (WHERE NOT {_usable_sql('weather_status', 'weather_body')}) AS weather_failed,
       count(*) FILTER (WHERE NOT {_usable_sql('air_status', 'air_body')}) AS air_failed,
       count(*) FILTER (WHERE weather_status IS NULL OR air_status IS NULL) AS timeouts,
       count(*) FILTER (WHERE {_usable_sql('weather_status', 'weather_body')}
                          AND {_usable_sql('air_status', 'air_body')}) AS both_ok
FROM responses GROUP BY station_id
"""


def response_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: polls, failed bodies per endpoint, timeouts and fully usable polls."""
    r = tables.responses(spark, data_dir)
    w_ok = usable("weather_status", "weather_body")
    a_ok = usable("air_status", "air_body")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        n(~w_ok).alias("weather_failed"),
        n(~a_ok).alias("air_failed"),
        n(F.col("weather_status").isNull() | F.col("air_status").isNull()).alias("timeouts"),
        n(w_ok & a_ok).alias("both_ok"),
    )


PARSE_SNAPSHOT_BODIES_SQL = f"""
WITH r AS (SELECT response_id, {_nan_marked_sql('weather_body')} AS b FROM responses
           WHERE weather_status = 200 AND weather_body IS NOT NULL)
SELECT response_id, {_field_sql('b', '$.dt', 'long')} AS dt, {_field_sql('b', '$.id', 'long')} AS station,
       {_field_sql('b', '$.main.temp', 'double')} AS temp, {_field_sql('b', '$.main.humidity', 'double')} AS humidity,
       {_field_sql('b', '$.main.pressure', 'double')} AS pressure,
       {_field_sql('b', '$.wind.speed', 'double')} AS wind_speed,
       {_field_sql('b', '$.clouds.all', 'int')} AS cloudiness
FROM r
"""

_DOUBLES = ("temp", "humidity", "pressure", "wind_speed", "pm2_5", "pm10", "co", "no2", "o3")
_COMPLETE_SQL = " AND ".join(["time_epoch IS NOT NULL", "cloudiness IS NOT NULL", "aqi IS NOT NULL"]
                             + [f"({c} IS NOT NULL AND NOT isnan({c}))" for c in _DOUBLES])

FLATTEN_RESPONSES_SQL = f"""
WITH r AS (
  SELECT response_id, station_id, epoch_us(polled_at) // 1000000 AS time_epoch,
         {_nan_marked_sql('weather_body')} AS w, {_nan_marked_sql('air_body')} AS a
  FROM responses
  WHERE {_usable_sql('weather_status', 'weather_body')} AND {_usable_sql('air_status', 'air_body')}
), e AS (
  SELECT r.*, t.i::INTEGER AS pos, json_extract(a, '$.list[' || t.i || ']') AS el
  FROM r, range(CASE WHEN json_type(a, '$.list') = 'ARRAY' THEN json_array_length(a, '$.list')::BIGINT ELSE 0 END) t(i)
), c AS (
  SELECT response_id, pos, time_epoch,
         {_field_sql('w', '$.main.temp', 'double')} AS temp, {_field_sql('w', '$.main.humidity', 'double')} AS humidity,
         {_field_sql('w', '$.main.pressure', 'double')} AS pressure,
         {_field_sql('w', '$.wind.speed', 'double')} AS wind_speed,
         {_field_sql('w', '$.clouds.all', 'int')} AS cloudiness,
         {_field_sql('el', '$.main.aqi', 'int')} AS aqi,
         {_field_sql('el', '$.components.pm2_5', 'double')} AS pm2_5,
         {_field_sql('el', '$.components.pm10', 'double')} AS pm10,
         {_field_sql('el', '$.components.co', 'double')} AS co,
         {_field_sql('el', '$.components.no2', 'double')} AS no2,
         {_field_sql('el', '$.components.o3', 'double')} AS o3,
         station_id
  FROM e
)
SELECT * FROM c WHERE {_COMPLETE_SQL}
"""

_GUARDED_SQL = ("CASE WHEN {ok} THEN {body} ELSE '{{}}' END")


def _guarded_sql(endpoint: str) -> str:
    return _GUARDED_SQL.format(ok=_usable_sql(f"{endpoint}_status", f"{endpoint}_body"), body=f"{endpoint}_body")


LAND_SNAPSHOTS_SQL = f"""
SELECT response_id, station_id, epoch_us(polled_at) // 1000000 AS "timestamp",
       {_guarded_sql('weather')} AS weather, {_guarded_sql('air')} AS air
FROM responses
"""

SNAPSHOT_ENVELOPE_SQL = f"""
SELECT response_id, station_id,
       '{{"timestamp": ' || (epoch_us(polled_at) // 1000000)::VARCHAR || ', "weather": '
       || {_guarded_sql('weather')} || ', "air": ' || {_guarded_sql('air')} || '}}' AS snapshot
FROM responses
"""

LAND_LEGACY_SNAPSHOTS_SQL = f"""
SELECT response_id, station_id, {_guarded_sql('weather')} AS weather, {_guarded_sql('air')} AS air FROM responses
"""

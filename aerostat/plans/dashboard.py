"""Dashboard data over the scored history: tiles, tables, chart series, error reports.

Groups are per station, with a null station forming one group of its own.
"Latest" orders by (poll time, snapshot id). Chart series come out in long
form (one row per time and series), ready for any plotting tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions import aqi
from aerostat.functions.text import PROTOTYPE_READING_PLACES, reading_texts, signed_fixed
from aerostat.functions.time import (
    HORIZON_MINUTES, epoch_to_time, shift_epoch, shift_time, utc_day,
)
from aerostat.operators.series import dedupe, last_rows, latest_by, min_rows_gate
from aerostat.schemas import HISTORY_COLUMNS
from aerostat.sources import tables

KEYS = ("station_id",)
LATEST_ORDER = ("time_epoch", "snapshot_id")

# DuckDB spellings of the scalar helpers, used by the result SQL below.
_ROUND_SQL = ("CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN NULL "
              "ELSE round_even({v}, 0)::INTEGER END")
_CLASS_SQL = ("CASE {r} WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' "
              "WHEN 4 THEN 'Poor' WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END")


def _round_sql(v: str) -> str:
    return _ROUND_SQL.format(v=v)


def _label_sql(v: str) -> str:
    return _CLASS_SQL.format(r=_round_sql(v))


def _display_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE {_round_sql(v)}::VARCHAR || ' (' || {_label_sql(v)} || ')' END"


AQI_ROUND_SQL = f"SELECT snapshot_id, time_epoch, pred_aqi, {_round_sql('pred_aqi')} AS aqi_round FROM history"


def aqi_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction rounded half to even to a whole class number."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", "time_epoch", "pred_aqi", aqi.aqi_round("pred_aqi").alias("aqi_round"))


AQI_LABEL_SQL = f"SELECT snapshot_id, time_epoch, pred_aqi, {_label_sql('pred_aqi')} AS aqi_label FROM history"


def aqi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction's class name after rounding; Unknown outside 1-5."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", "time_epoch", "pred_aqi", aqi.aqi_label("pred_aqi").alias("aqi_label"))


AQI_LABEL_EXACT_SQL = """
SELECT snapshot_id, time_epoch, pred_aqi,
       CASE WHEN pred_aqi = 1 THEN 'Good' WHEN pred_aqi = 2 THEN 'Fair'
            WHEN pred_aqi = 3 THEN 'Moderate' WHEN pred_aqi = 4 THEN 'Poor'
            WHEN pred_aqi = 5 THEN 'Very Poor' ELSE 'Unknown' END AS aqi_label_exact
FROM history
"""


def aqi_label_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prototype's labelling: a class name only for exact class numbers."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", "time_epoch", "pred_aqi",
                    aqi.aqi_label_exact("pred_aqi").alias("aqi_label_exact"))


EPOCH_TO_TIME_SQL = """
SELECT snapshot_id, time_epoch, (TIMESTAMP '1970-01-01' + to_seconds(time_epoch)) AS time FROM observations
"""


def epoch_to_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll times of the store as naive UTC timestamps."""
    o = tables.observations(spark, data_dir)
    return o.select("snapshot_id", "time_epoch", epoch_to_time("time_epoch").alias("time"))


SHIFT_HORIZON_SQL = f"""
SELECT snapshot_id, time_epoch + 60 * {HORIZON_MINUTES} AS time_epoch_ahead,
       time + INTERVAL {HORIZON_MINUTES} MINUTE AS time_ahead
FROM history
"""


def shift_horizon(spark: SparkSession, data_dir: str, minutes: int = HORIZON_MINUTES) -> DataFrame:
    """History times moved forward by the forecast horizon."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", shift_epoch("time_epoch", minutes).alias("time_epoch_ahead"),
                    shift_time("time", minutes).alias("time_ahead"))


PREDICTION_DELTA_SQL = """
SELECT snapshot_id, time_epoch, aqi, pred_aqi, pred_aqi - aqi AS delta,
       CASE WHEN pred_aqi IS NULL THEN NULL ELSE printf('%+.1f', pred_aqi - aqi) END AS delta_text
FROM history
"""


def prediction_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded prediction minus actual index, also as signed one-decimal text."""
    h = tables.history(spark, data_dir)
    delta = (F.col("pred_aqi") - F.col("aqi")).cast("double")
    return h.select("snapshot_id", "time_epoch", "aqi", "pred_aqi", delta.alias("delta"),
                    signed_fixed(delta, 1).alias("delta_text"))


def _fmt_sql(c: str, places: int) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'nan' "
            f"WHEN isinf({c}) THEN (CASE WHEN {c} > 0 THEN 'inf' ELSE '-inf' END) "
            f"ELSE printf('%.{places}f', {c}::DOUBLE) END")


_READINGS_SQL = ", ".join([
    _fmt_sql("temp", 1) + " AS temp_text", _fmt_sql("humidity", 0) + " AS humidity_text",
    _fmt_sql("wind_speed", 1) + " AS wind_text", _fmt_sql("cloudiness", 0) + " AS cloud_text",
    _fmt_sql("pm2_5", 1) + " AS pm2_5_text", _fmt_sql("pm10", 1) + " AS pm10_text",
    _fmt_sql("co", 2) + " AS co_text", _fmt_sql("no2", 2) + " AS no2_text",
    _fmt_sql("o3", 2) + " AS o3_text",
])

FORMAT_METRICS_SQL = f"SELECT snapshot_id, time_epoch, {_READINGS_SQL} FROM history"


def format_metrics(spark: SparkSession, data_dir: str, prototype: bool = False) -> DataFrame:
    """The dashboard readings as fixed-decimal text (``prototype=True``: the prototype's places)."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", "time_epoch",
                    *reading_texts(PROTOTYPE_READING_PLACES if prototype else None))


AQI_DISPLAY_SQL = f"""
SELECT snapshot_id, time_epoch, {_display_sql('pred_aqi')} AS pred_text,
       {_display_sql('forecast_10min')} AS forecast_text, {_display_sql('aqi')} AS current_text
FROM history
"""


def _display_columns() -> list:
    return [aqi.aqi_display("pred_aqi").alias("pred_text"),
            aqi.aqi_display("forecast_10min").alias("forecast_text"),
            aqi.aqi_display("aqi").alias("current_text")]


def aqi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile texts such as ``3 (Moderate)`` for predicted, forecast and current index."""
    h = tables.history(spark, data_dir)
    return h.select("snapshot_id", "time_epoch", *_display_columns())


FORECAST_CONSISTENCY_CHECK_SQL = """
SELECT snapshot_id, time_epoch, pred_aqi, forecast_10min FROM history
WHERE pred_aqi IS DISTINCT FROM forecast_10min
"""


def forecast_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose stored forecast differs from the current prediction."""
    h = tables.history(spark, data_dir)
    return h.filter(~F.col("pred_aqi").eqNullSafe(F.col("forecast_10min"))) \
        .select("snapshot_id", "time_epoch", "pred_aqi", "forecast_10min")


def latest_rows(history: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Each group's latest history row, whole; ``keys=()`` treats the history as one series."""
    cols = [c for c in HISTORY_COLUMNS if c not in keys]
    latest = latest_by(history, keys, LATEST_ORDER, cols)
    return latest.select(*HISTORY_COLUMNS)


def latest_observation(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Each station's latest scored row, the row behind the dashboard tiles."""
    return latest_rows(tables.history(spark, data_dir), keys)


def aqi_overview(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Dashboard tiles per station: labelled predicted, forecast and current index plus readings."""
    latest = latest_rows(tables.history(spark, data_dir), keys)
    return latest.select("station_id", "time_epoch", "snapshot_id", *_display_columns(), *reading_texts())


RECENT_ROWS_N = 10


def recent_rows(spark: SparkSession, data_dir: str, n: int = RECENT_ROWS_N,
                keys: tuple[str, ...] = KEYS) -> DataFrame:
    """The recent-data table: each station's last ``n`` rows, numbered oldest first."""
    h = tables.history(spark, data_dir)
    rows = last_rows(h, keys, LATEST_ORDER, n)
    return rows.select("station_id", "seq", *[c for c in HISTORY_COLUMNS if c != "station_id"])


MIN_HISTORY_ROWS = 2

MIN_HISTORY_GATE_SQL = f"""
SELECT h.* FROM history h
JOIN (SELECT station_id FROM history GROUP BY station_id HAVING count(*) >= {MIN_HISTORY_ROWS}) g
  ON h.station_id IS NOT DISTINCT FROM g.station_id
"""


def min_history_gate(spark: SparkSession, data_dir: str, n: int = MIN_HISTORY_ROWS,
                     keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Rows of stations whose series holds at least ``n`` rows; smaller series withheld."""
    return min_rows_gate(tables.history(spark, data_dir), keys, n)


DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM history"


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove readings scored and appended more than once."""
    return dedupe(tables.history(spark, data_dir).select(*HISTORY_COLUMNS))


WEATHER_METRICS = ("temp", "humidity")

WEATHER_TREND_SQL = """
SELECT station_id, time, 'temp' AS series, temp AS value FROM history
UNION ALL SELECT station_id, time, 'humidity', humidity FROM history
"""


def weather_trend(spark: SparkSession, data_dir: str,
                  metrics: tuple[str, ...] = WEATHER_METRICS) -> DataFrame:
    """Weather chart data in long form: one row per history row and metric."""
    h = tables.history(spark, data_dir)
    wide = h.select("station_id", "time", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["station_id", "time"], list(metrics), "series", "value")


AQI_TREND_SQL = f"""
WITH h AS (SELECT *, max(time) OVER (PARTITION BY station_id) AS now FROM history)
SELECT station_id, time, 'actual' AS series, aqi::DOUBLE AS value, now FROM h
UNION ALL SELECT station_id, time, 'predicted', pred_aqi, now FROM h
UNION ALL SELECT station_id, time + INTERVAL {HORIZON_MINUTES} MINUTE, 'forecast', forecast_10min, now FROM h
"""


def aqi_trend(spark: SparkSession, data_dir: str, prototype: bool = False,
              keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Air-quality chart data: actual, predicted and shifted forecast series, with a now marker.

    The marker is each station's greatest time, computed by a partial
    aggregate and joined back (one row per station), not by a window over
    the station's whole series; with ``keys=()`` (one series) it is a single
    value. ``prototype=True`` gives the prototype's chart instead: the
    prediction rounded half to even and no forecast.
    """
    h = tables.history(spark, data_dir)
    predicted = aqi.aqi_round("pred_aqi").cast("double") if prototype else F.col("pred_aqi")
    series = [
        F.struct(F.col("time").alias("time"), F.lit("actual").alias("series"),
                 F.col("aqi").cast("double").alias("value")),
        F.struct(F.col("time").alias("time"), F.lit("predicted").alias("series"), predicted.alias("value")),
    ]
    if not prototype:
        series.append(F.struct(shift_time("time").alias("time"), F.lit("forecast").alias("series"),
                               F.col("forecast_10min").alias("value")))
    points = F.array(*series)
    columns = [F.col("station_id"), F.inline(points)]
    if not keys:
        latest = h.agg(F.max("time")).first()[0]
        return h.select(*columns, F.lit(latest).cast("timestamp_ntz").alias("now"))
    now = h.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max("time").alias("now"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    # The rows meet their station's latest time before each becomes several points.
    return h.join(now, cond, "left").select(*columns, "now")


PREDICTION_ERROR_BY_STATION_SQL = f"""
SELECT station_id, count(*) AS scored, avg(abs(pred_aqi - aqi)) AS mae,
       sqrt(avg((pred_aqi - aqi) * (pred_aqi - aqi))) AS rmse, avg(pred_aqi - aqi) AS bias,
       avg(CASE WHEN {_round_sql('pred_aqi')} = aqi THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM history WHERE pred_aqi IS NOT NULL GROUP BY station_id
"""


def prediction_error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: mean absolute error, RMSE, bias and exact-class hit rate of stored predictions."""
    h = tables.history(spark, data_dir).filter(F.col("pred_aqi").isNotNull())
    err = F.col("pred_aqi") - F.col("aqi")
    hit = F.when(F.coalesce(aqi.aqi_round("pred_aqi") == F.col("aqi"), F.lit(False)), 1.0).otherwise(0.0)
    return h.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.avg(hit).alias("hit_rate"),
    )


PREDICTION_LABEL_CONFUSION_SQL = f"""
SELECT aqi, {_round_sql('pred_aqi')} AS predicted, count(*) AS rows FROM history GROUP BY ALL
"""


def prediction_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each actual class was predicted as each class (null prediction its own class)."""
    h = tables.history(spark, data_dir)
    return h.groupBy("aqi", aqi.aqi_round("pred_aqi").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))


MODEL_DRIFT_BY_DAY_SQL = f"""
SELECT station_id, (TIMESTAMP '1970-01-01' + to_seconds(time_epoch))::DATE AS day, count(*) AS scored,
       avg(abs(pred_aqi - aqi)) AS mae, sqrt(avg((pred_aqi - aqi) * (pred_aqi - aqi))) AS rmse,
       avg(pred_aqi - aqi) AS bias,
       avg(CASE WHEN {_round_sql('pred_aqi')} = aqi THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM history WHERE pred_aqi IS NOT NULL GROUP BY ALL
"""


def model_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of the stored predictions per station, to see when a retrained model is due.

    Per station (null one group) and UTC day of poll time, over scored rows
    (repeats included): rows, mean absolute error, RMSE, bias and the share
    of rows whose rounded prediction is the actual class.
    """
    h = tables.history(spark, data_dir).filter(F.col("pred_aqi").isNotNull())
    err = F.col("pred_aqi") - F.col("aqi")
    hit = F.when(F.coalesce(aqi.aqi_round("pred_aqi") == F.col("aqi"), F.lit(False)), 1.0).otherwise(0.0)
    return h.groupBy("station_id", utc_day("time_epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.avg(hit).alias("hit_rate"),
    )

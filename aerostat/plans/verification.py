"""Check predictions against what happened: forecasts, competing models, and episodes of poor air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.aqi import aqi_round
from aerostat.model import forest
from aerostat.operators.ordered import with_previous
from aerostat.schemas import FEATURES, OBS_COLUMNS
from aerostat.sources import tables

# A forecast is checked against the first reading from 10 to 15 minutes later.
AHEAD_FROM, AHEAD_TO = 600, 900
POOR_LEVEL = 4
DAY = 86400


def _present(column: str) -> F.Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def with_outcome(rows: DataFrame, readings: DataFrame) -> DataFrame:
    """``rows`` with ``outcome`` and ``outcome_epoch``: the station's first index from 10 to 15 minutes later, else null.

    The greatest index counts where one second has several. Rows and readings
    meet in stretches of time as long as the search, so no task gets the whole
    series of a busy station.
    """
    width = AHEAD_TO - AHEAD_FROM
    moments = readings.groupBy("station_id", F.col("time_epoch").alias("outcome_epoch")).agg(F.max("aqi").alias("outcome"))
    moments = moments.withColumn("stretch", F.floor(F.col("outcome_epoch") / width))
    first = F.floor((F.col("time_epoch") + AHEAD_FROM) / width)
    asked = rows.select("station_id", "time_epoch").distinct().withColumn("stretch", F.explode(F.array(first, first + 1)))
    later = F.col("outcome_epoch") - F.col("time_epoch")
    found = asked.join(moments, ["station_id", "stretch"]).filter(later.between(AHEAD_FROM, AHEAD_TO))
    nearest = found.groupBy("station_id", "time_epoch").agg(F.min(F.struct("outcome_epoch", "outcome")).alias("next"))
    return rows.join(nearest, ["station_id", "time_epoch"], "left").select(
        *rows.columns, F.col("next.outcome").alias("outcome"), F.col("next.outcome_epoch").alias("outcome_epoch"))


FORECAST_VERIFICATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM model_history WHERE forecast_10min IS NOT NULL AND NOT isnan(forecast_10min)),
o AS (SELECT f.*, (SELECT max(m.aqi) FROM model_history m WHERE m.station_id = f.station_id AND m.time_epoch =
        (SELECT min(n.time_epoch) FROM model_history n WHERE n.station_id = f.station_id
           AND n.time_epoch BETWEEN f.time_epoch + 600 AND f.time_epoch + 900)) AS outcome FROM f)
SELECT model_uid, count(*) AS forecasts, count(outcome) AS verified, avg(abs(forecast_10min - outcome)) AS mae,
       avg(forecast_10min - outcome) AS bias,
       avg(CASE WHEN outcome IS NULL THEN NULL WHEN round_even(forecast_10min, 0) = outcome THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(abs(aqi - outcome)) AS unchanged_mae
FROM o GROUP BY model_uid
"""


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: how its ten-minute forecasts compare with the index measured then, and with expecting no change."""
    readings = tables.read_table(spark, data_dir, "model_history")
    checked = with_outcome(readings.filter(_present("forecast_10min")).distinct(), readings)
    error, outcome = F.col("forecast_10min") - F.col("outcome"), F.col("outcome")
    hit = F.when(outcome.isNotNull(), F.when(aqi_round("forecast_10min") == outcome, 1.0).otherwise(0.0))
    return checked.groupBy("model_uid").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("outcome").alias("verified"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"), F.avg(hit).alias("hit_rate"), F.avg(F.abs(F.col("aqi") - outcome)).alias("unchanged_mae"))


COMPARE_MODELS_SQL = """
WITH m AS (SELECT DISTINCT snapshot_id, model_uid, pred_aqi - aqi AS error FROM model_history
           WHERE model_uid IS NOT NULL AND pred_aqi IS NOT NULL AND NOT isnan(pred_aqi)),
p AS (SELECT a.model_uid AS model_a, b.model_uid AS model_b, count(*) AS shared, sqrt(avg(a.error ** 2)) AS rmse_a,
             sqrt(avg(b.error ** 2)) AS rmse_b, count(*) FILTER (abs(a.error) < abs(b.error)) AS closer_a,
             count(*) FILTER (abs(b.error) < abs(a.error)) AS closer_b
      FROM m a JOIN m b ON a.snapshot_id = b.snapshot_id AND a.model_uid < b.model_uid GROUP BY ALL)
SELECT *, CASE WHEN rmse_a < rmse_b THEN model_a WHEN rmse_b < rmse_a THEN model_b END AS better FROM p
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two models on the readings that both scored: their errors, and which one is closer."""
    scored = tables.read_table(spark, data_dir, "model_history").filter(F.col("model_uid").isNotNull() & _present("pred_aqi"))
    errors = scored.groupBy("snapshot_id", "model_uid").agg(F.min(F.col("pred_aqi") - F.col("aqi")).alias("error"))
    a = errors.select("snapshot_id", F.col("model_uid").alias("model_a"), F.col("error").alias("a"))
    b = errors.select("snapshot_id", F.col("model_uid").alias("model_b"), F.col("error").alias("b"))
    pairs = a.join(b, "snapshot_id").filter("model_a < model_b").groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("shared"), F.sqrt(F.avg(F.col("a") * F.col("a"))).alias("rmse_a"),
        F.sqrt(F.avg(F.col("b") * F.col("b"))).alias("rmse_b"),
        F.count_if(F.abs("a") < F.abs("b")).alias("closer_a"), F.count_if(F.abs("b") < F.abs("a")).alias("closer_b"))
    return pairs.withColumn("better", F.when(F.col("rmse_a") < F.col("rmse_b"), F.col("model_a"))
                            .when(F.col("rmse_b") < F.col("rmse_a"), F.col("model_b")))


POOR_AIR_EPISODES_SQL = f"""
WITH m AS (SELECT station_id, time_epoch, max(aqi) AS level FROM observations WHERE station_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, level >= {POOR_LEVEL} AS poor, lead(time_epoch) OVER w AS next_epoch,
             row_number() OVER w - row_number() OVER (PARTITION BY station_id, level >= {POOR_LEVEL} ORDER BY time_epoch) AS run
      FROM m WINDOW w AS (PARTITION BY station_id ORDER BY time_epoch))
SELECT station_id, min(time_epoch) AS start_epoch, max(time_epoch) AS end_epoch, count(*) AS moments, max(level) AS aqi_max,
       max_by(coalesce(next_epoch, -1), time_epoch) AS recovered_epoch
FROM s WHERE poor GROUP BY station_id, run
"""
POOR_AIR_EPISODES_SQL = f"SELECT * REPLACE (nullif(recovered_epoch, -1) AS recovered_epoch) FROM ({POOR_AIR_EPISODES_SQL})"


def poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's unbroken runs of poor air: when they began and ended, how bad they got, when the air recovered.

    Episodes are numbered by counting their starts, first within a day and
    then over the days, so a busy station's series is never sorted as a whole.
    """
    observed = tables.observations(spark, data_dir).filter("station_id IS NOT NULL")
    moments = observed.groupBy("station_id", "time_epoch").agg(F.max("aqi").alias("level")).select(
        "*", (F.col("level") >= POOR_LEVEL).alias("poor"), F.floor(F.col("time_epoch") / DAY).alias("day"))
    known = with_previous(moments, ["station_id"], ["time_epoch"], ["poor"], F.col("day"))
    starts = known.withColumn("starts", (F.col("poor") & ~F.coalesce("prev_poor", F.lit(False))).cast("long"))
    days = starts.groupBy("station_id", "day").agg(F.sum("starts").alias("n"))
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("station_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("station_id", "day").orderBy("time_epoch").rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("so_far", F.sum("starts").over(within)).join(before, ["station_id", "day"]).withColumn(
        "episode", F.col("before") + F.col("so_far"))
    when_poor = lambda column: F.when(F.col("poor"), F.col(column))
    return numbered.filter("episode > 0").groupBy("station_id", "episode").agg(
        F.min(when_poor("time_epoch")).alias("start_epoch"), F.max(when_poor("time_epoch")).alias("end_epoch"),
        F.count_if("poor").alias("moments"), F.max(when_poor("level")).alias("aqi_max"),
        F.min(F.when(~F.col("poor"), F.col("time_epoch"))).alias("recovered_epoch")).drop("episode")


def train_forecaster(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a forest to the index ten minutes later, save it, and compare its error on later readings with simple guesses.

    The present index joins the ten features. The forest is saved on its own
    path, beside the model of the present index.
    """
    history = tables.read_table(spark, data_dir, "model_history")
    readings = history.select("station_id", "snapshot_id", *OBS_COLUMNS).distinct()
    known = with_outcome(readings, history).filter("outcome IS NOT NULL")
    low, high = readings.agg(F.min("time_epoch"), F.max("time_epoch")).first()
    cut = low + 0.8 * (high - low)
    rows = known.withColumn("present_aqi", F.col("aqi").cast("double")).withColumn("aqi", F.col("outcome"))
    train, test = rows.filter(F.col("outcome_epoch") < cut), rows.filter(F.col("time_epoch") >= cut)
    model = forest.fit(train, features=[*FEATURES, "present_aqi"])
    forest.save(model, model_path or scratch_path(spark, "models/forecaster"))
    n_train, mean = train.agg(F.count(F.lit(1)), F.avg("outcome")).first()
    rmse = lambda guess: F.sqrt(F.avg((guess - F.col("outcome")) * (guess - F.col("outcome"))))
    return forest.predict(model, test, "guess").agg(
        F.lit(n_train).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), rmse(F.lit(mean)).alias("baseline_rmse"),
        rmse(F.col("present_aqi")).alias("current_rmse"), rmse(F.col("guess")).alias("test_rmse"))

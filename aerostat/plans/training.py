"""Model jobs: train, evaluate, save and load the forest, and score with it.

The trainer fits on the whole observation store and saves the pipeline; the
scorers load it once and apply it to whole DataFrames (the store, the landed
snapshots or a stream). Because poll time is not a model input, the
ten-minute forecast always equals the current prediction; it is computed by
really scoring the shifted rows, so that a model with time features would
forecast without code changes.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.aqi import aqi_label, aqi_round, class_name
from aerostat.functions.time import HORIZON_MINUTES, epoch_to_time
from aerostat.model import forest
from aerostat.operators import flatten as fl
from aerostat.plans.collector import FIRST_READING_SQL
from aerostat.plans.files import snapshot_files
from aerostat.schemas import FEATURES, HISTORY_COLUMNS, LABEL
from aerostat.sources import landing, store, tables

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as the trainer reads it, schema checked."""
    return store.scan_store(spark, tables.table_path(data_dir, "observations"))


def train_and_save(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """Fit the forest on every stored observation and save it, replacing any earlier model."""
    path = model_path or forest.default_model_path(spark, data_dir)
    model = forest.fit(training_rows(spark, data_dir))
    forest.save(model, path)
    return model


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model the trainer saved for ``data_dir``; trained first when none exists yet."""
    path = model_path or forest.default_model_path(spark, data_dir)
    model = forest.load(spark, path)
    return train_and_save(spark, data_dir, path) if model is None else model


def _rmse(err: F.Column) -> F.Column:
    return F.sqrt(F.avg(err * err))


def train_aqi_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Trainer job: fit on the whole store, save, and report fit quality.

    One row: rows used, forest size, the label's spread around its mean
    (the error of always predicting the mean) and the model's training RMSE.
    """
    path = model_path or forest.default_model_path(spark, data_dir)
    model = train_and_save(spark, data_dir, path)
    rows = training_rows(spark, data_dir)
    scored = forest.predict(model, rows)
    stats = scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.stddev_pop(F.col(LABEL).cast("double")).alias("baseline_rmse"),
        _rmse(F.col("pred_aqi") - F.col(LABEL)).alias("train_rmse"),
    )
    return stats.select(
        "train_rows", F.lit(forest.NUM_TREES).alias("num_trees"), F.lit(forest.MAX_DEPTH).alias("max_depth"),
        F.lit(len(FEATURES)).alias("num_features"), "baseline_rmse", "train_rmse")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features of each observation packed, in model order, into one vector."""
    obs = tables.observations(spark, data_dir)
    packed = forest.assembler().transform(obs)
    return packed.select("snapshot_id", LABEL, forest.assembled_features(packed).alias("features"))


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, save it, load it, and score every observation with both.

    Both predictions come from one pass over the rows: the loaded pipeline is
    applied to the output of the fitted one, with no join.
    """
    fitted = forest.fit(training_rows(spark, data_dir))
    path = scratch_path(spark, "models/roundtrip")
    forest.save(fitted, path)
    loaded = forest.load(spark, path)
    if loaded is None:
        raise RuntimeError(f"model not found after saving to {path}")
    obs = tables.observations(spark, data_dir)
    first = forest.predict(fitted, obs, "pred_saved")
    both = forest.predict(loaded, first, "pred_loaded")
    return both.select("snapshot_id", "time_epoch", "pred_saved", "pred_loaded")


def batch_score_observations(spark: SparkSession, data_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Score every stored observation with the saved forest in one pass."""
    model = saved_model(spark, data_dir, model_path)
    obs = tables.observations(spark, data_dir)
    return forest.predict(model, obs).select("snapshot_id", "station_id", "time_epoch", LABEL, "pred_aqi")


def score_with_forecast(model: PipelineModel | None, rows: DataFrame,
                        minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Add ``pred_aqi`` and ``forecast_10min`` (the same rows scored ``minutes`` later).

    The second scoring reads the first one's output with the time moved
    ahead, so both come from one pass with no join.
    """
    now = forest.predict(model, rows, "pred_aqi")
    ahead = now.withColumn("_time_now", F.col("time_epoch")) \
        .withColumn("time_epoch", F.col("time_epoch") + F.lit(60 * minutes))
    later = forest.predict(model, ahead, "forecast_10min")
    return later.withColumn("time_epoch", F.col("_time_now")).drop("_time_now")


def forecast_horizon(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each observation scored now and with its time moved ten minutes ahead."""
    model = saved_model(spark, data_dir, model_path)
    obs = tables.observations(spark, data_dir)
    scored = score_with_forecast(model, obs)
    return scored.select("snapshot_id", "time_epoch",
                         (F.col("time_epoch") + F.lit(60 * HORIZON_MINUTES)).alias("time_epoch_ahead"),
                         "pred_aqi", "forecast_10min")


# Share of the observed time span used for training in the holdout evaluation.
TRAIN_SHARE = 0.8


def holdout_evaluation(spark: SparkSession, data_dir: str, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Train on the earlier observations, measure error on the later ones.

    The cut is ``min + share * (max - min)`` of poll time. The baseline is
    predicting the mean training label for every test row.
    """
    obs = training_rows(spark, data_dir)
    lo, hi = obs.agg(F.min("time_epoch"), F.max("time_epoch")).first()
    cut = lo + train_share * (hi - lo)
    train = obs.filter(F.col("time_epoch") < F.lit(cut))
    test = obs.filter(F.col("time_epoch") >= F.lit(cut))
    train_rows, mean_label = train.agg(F.count(F.lit(1)), F.avg(F.col(LABEL).cast("double"))).first()
    model = forest.fit(train)
    scored = forest.predict(model, test)
    err = F.col("pred_aqi") - F.col(LABEL)
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        _rmse(F.col(LABEL) - F.lit(mean_label)).alias("baseline_rmse"),
        _rmse(err).alias("test_rmse"),
        F.avg(F.abs(err)).alias("test_mae"),
    )
    return test_stats.select(F.lit(train_rows).cast("bigint").alias("train_rows"), "test_rows",
                             "baseline_rmse", "test_rmse", "test_mae")


def score_without_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score landed readings before any model exists: null predictions labelled Unknown.

    A model path that exists but holds an incomplete model is an error.
    """
    path = model_path or scratch_path(spark, "models/not_trained_yet")
    model = forest.load(spark, path)
    rows = fl.first_reading(tables.snapshots(spark, data_dir))
    scored = score_with_forecast(model, rows)
    return scored.select("snapshot_id", "file_path", "time_epoch", "station_id", LABEL,
                         "pred_aqi", "forecast_10min", aqi_label("pred_aqi").alias("pred_label"),
                         class_name(LABEL).alias("current_label"))


def history_records(scored: DataFrame) -> DataFrame:
    """Scored readings in history layout: features, actual index, both predictions, time."""
    return scored.withColumn("time", epoch_to_time("time_epoch")).select(*HISTORY_COLUMNS)


def score_newest(spark: SparkSession, files: DataFrame, documents_of, model: PipelineModel | None,
                 history_path: str) -> DataFrame:
    """Score the newest snapshot file's latest complete reading now and ahead; append it.

    ``files`` lists candidate snapshot files (``file_path, modified_at``);
    ``documents_of(path)`` returns that file's snapshot documents (none for
    ``None``, when there is nothing new to score). The newest
    file is the one with the greatest modification time (ties to the greatest
    path) not yet recorded in the log beside the history; its latest reading
    is the greatest (poll time, snapshot id), then the least list position.
    The scored row is appended to the history and the file to the log. A job
    that stops in between scores the file again and replaces its own row.
    """
    log_path = history_path.rstrip("/") + "_scored_files"
    newest = files.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1) \
        .select("file_path", "modified_at")
    if store.exists(spark, log_path):
        newest = newest.join(store.read(spark, log_path), ["file_path", "modified_at"], "left_anti")
    picked = newest.first()
    docs = documents_of(picked["file_path"] if picked is not None else None)
    rows = fl.flatten(docs, keep=("snapshot_id", "file_path"), with_pos=True)
    best = rows.orderBy(F.col("time_epoch").desc(), F.col("snapshot_id").desc(), F.col("pos").asc()).limit(1)
    scored = store.write_table(spark, score_with_forecast(model, best), scratch_path(spark, "latest_scored"))
    if picked is not None:
        run = hashlib.sha256(f"{picked['file_path']} {picked['modified_at']}".encode()).hexdigest()[:32]
        store.append(history_records(scored), history_path, f"file-{run}")
        store.append(spark.createDataFrame([(picked["file_path"], picked["modified_at"])],
                                           "file_path string, modified_at timestamp"), log_path)
    return scored.select(
        F.regexp_extract("file_path", r"[^/]*$", 0).alias("file_name"), "snapshot_id", "station_id",
        "time_epoch", LABEL, "pred_aqi", "forecast_10min",
        aqi_label("pred_aqi").alias("pred_label"), class_name(LABEL).alias("current_label"))


def score_latest_snapshot(spark: SparkSession, data_dir: str, history_path: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Dashboard job: score the newest landed file's latest complete reading and append it.

    The newest file is the non-empty ``*.json`` file of the folder listing
    with the greatest modification time (ties to the greatest path); its
    documents come from the landed-snapshot table, read with a pushed-down
    filter on the path. A file already scored is skipped.
    """
    snaps = tables.snapshots(spark, data_dir)
    return score_newest(
        spark, snapshot_files(tables.landed_files(spark, data_dir)),
        lambda path: snaps.filter(F.col("file_path") == F.lit(path)),
        saved_model(spark, data_dir, model_path), history_path or scratch_path(spark, "history"))


def score_newest_landed_file(spark: SparkSession, landing_root: str, model_path: str,
                             history_path: str) -> DataFrame:
    """The dashboard job on the landing folder itself: list, pick the newest, read only that file.

    Loads the saved model once (null predictions when none is saved yet).
    """
    files = landing.list_snapshot_files(spark, landing_root).filter(F.col("size_bytes") > 0)
    return score_newest(spark, files,
                        lambda path: landing.read_snapshots(spark, landing_root, files=[path] if path else []),
                        forest.load(spark, model_path), history_path)


def first_and_last_scored(first_docs: DataFrame, last_docs: DataFrame) -> DataFrame:
    """Fit a default forest on one file's readings and score every complete reading of another.

    Both files are flattened with the provider clock (legacy snapshots
    count). An empty training file makes the fit fail.
    """
    def readings(docs: DataFrame) -> DataFrame:
        return fl.flatten(docs, clock=fl.PROVIDER_CLOCK, with_pos=True)

    model = forest.fit(readings(first_docs), forest.STARTER_TREES, forest.STARTER_DEPTH, forest.SEED)
    scored = forest.predict(model, readings(last_docs), "prediction")
    return scored.select("snapshot_id", "pos", "time_epoch", LABEL, "prediction",
                         aqi_round("prediction").alias("prediction_int"))


def prototype_train_first_score_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prototype job: fit a default forest on the first file by name, score the last one.

    The two chosen paths are single values, pushed into the snapshot scan
    as filters.
    """
    files = snapshot_files(tables.landed_files(spark, data_dir))
    bounds = files.agg(F.min("file_path").alias("first"), F.max("file_path").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        raise ValueError("no snapshot file to train on")
    snaps = tables.snapshots(spark, data_dir)
    return first_and_last_scored(snaps.filter(F.col("file_path") == F.lit(bounds["first"])),
                                 snaps.filter(F.col("file_path") == F.lit(bounds["last"])))


def train_first_score_last_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """The prototype job on the landing folder: only the first and last files by name are read."""
    files = landing.list_snapshot_files(spark, landing_root).filter(F.col("size_bytes") > 0)
    bounds = files.agg(F.min("file_path").alias("first"), F.max("file_path").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        raise ValueError("no snapshot file to train on")
    return first_and_last_scored(landing.read_snapshots(spark, landing_root, files=[bounds["first"]]),
                                 landing.read_snapshots(spark, landing_root, files=[bounds["last"]]))


def fill_missing_predictions(spark: SparkSession, history_path: str, model: PipelineModel) -> DataFrame:
    """Replace the history by one whose missing predictions and forecasts come from ``model``; nothing else changes."""
    stored = store.read_history(spark, history_path)
    held = stored.withColumnsRenamed({"pred_aqi": "stored_pred", "forecast_10min": "stored_forecast"})
    scored = score_with_forecast(model, held)
    filled = scored.withColumn("pred_aqi", F.coalesce("stored_pred", "pred_aqi")).withColumn(
        "forecast_10min", F.coalesce("stored_forecast", "forecast_10min"))
    return store.replace_table(spark, filled.select(*stored.columns), history_path)


def append_history(spark: SparkSession, history_path: str, scored: DataFrame) -> DataFrame:
    """Append scored readings to the history as records; duplicates are kept.

    ``scored`` holds the 12 observation columns, ``station_id``,
    ``snapshot_id``, ``pred_aqi`` and ``forecast_10min``. Returns the whole
    history after the append.
    """
    store.append(history_records(scored), history_path)
    return store.read_history(spark, history_path).select(*HISTORY_COLUMNS)


ASSEMBLE_FEATURES_SQL = f"""
SELECT snapshot_id, aqi, [{", ".join(c if c != "cloudiness" else "cloudiness::DOUBLE" for c in FEATURES)}] AS features
FROM observations
"""

SCORE_WITHOUT_MODEL_SQL = f"""
SELECT snapshot_id, file_path, time_epoch, station_id, aqi,
       NULL::DOUBLE AS pred_aqi, NULL::DOUBLE AS forecast_10min, 'Unknown' AS pred_label,
       CASE aqi WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' WHEN 4 THEN 'Poor'
                WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END AS current_label
FROM ({FIRST_READING_SQL})
"""

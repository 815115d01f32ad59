import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.model import forest
from aerostat.plans import training as t
from aerostat.plans.collector import first_reading
from aerostat.schemas import FEATURES, LABEL


def test_train_beats_mean(spark, sf_small):
    row = t.train_aqi_model(spark, sf_small).first()
    assert row.num_trees == 100 and row.max_depth == 7 and row.num_features == 10
    assert row.train_rows == spark.read.parquet(f"{sf_small}/observations.parquet").count()
    assert row.train_rmse < row.baseline_rmse


def test_roundtrip_is_exact(spark, sf_small):
    df = t.model_save_load_roundtrip(spark, sf_small)
    assert df.count() == spark.read.parquet(f"{sf_small}/observations.parquet").count()
    assert df.filter(~F.col("pred_saved").eqNullSafe(F.col("pred_loaded"))).count() == 0


def test_batch_scores_follow_features(spark, sf_small):
    df = t.batch_score_observations(spark, sf_small)
    stats = df.agg(F.min("pred_aqi"), F.max("pred_aqi"),
                   F.sqrt(F.avg((F.col("pred_aqi") - F.col("aqi")) ** 2)),
                   F.stddev_pop("aqi")).first()
    assert 1 <= stats[0] and stats[1] <= 5
    assert stats[2] < stats[3]
    obs = spark.read.parquet(f"{sf_small}/observations.parquet")
    direct = forest.predict(t.saved_model(spark, sf_small), obs)
    feats = ["temp", "humidity", "pressure", "wind_speed", "cloudiness", "pm2_5", "pm10", "co", "no2", "o3"]
    per_vec = direct.groupBy(*feats).agg(F.count_distinct("pred_aqi").alias("n"))
    assert per_vec.filter("n > 1").count() == 0
    cols = ["snapshot_id", "station_id", "time_epoch", "aqi", "pred_aqi"]
    assert sorted(df.collect()) == sorted(direct.select(*cols).collect())


def test_forecast_equals_prediction(spark, sf_small):
    df = t.forecast_horizon(spark, sf_small)
    assert df.filter(F.col("time_epoch_ahead") != F.col("time_epoch") + 600).count() == 0
    assert df.filter(~F.col("pred_aqi").eqNullSafe(F.col("forecast_10min"))).count() == 0


def test_holdout_beats_mean(spark, sf_small):
    row = t.holdout_evaluation(spark, sf_small).first()
    obs = spark.read.parquet(f"{sf_small}/observations.parquet").count()
    assert row.train_rows + row.test_rows == obs
    assert row.test_rmse < row.baseline_rmse


def test_score_without_model(spark, odd_dir):
    df = t.score_without_model(spark, odd_dir)
    assert df.count() == first_reading(spark, odd_dir).count()
    assert df.filter(F.col("pred_aqi").isNotNull() | (F.col("pred_label") != "Unknown")).count() == 0


def test_incomplete_model_is_an_error(spark, sf_small):
    path = scratch_path(spark, "models/broken")
    forest.save(t.saved_model(spark, sf_small), path)
    local = path.replace("file:", "")
    stages = os.path.join(local, "stages")
    forest_stage = [d for d in os.listdir(stages) if "RandomForest" in d][0]
    shutil.rmtree(os.path.join(stages, forest_stage, "data"))
    with pytest.raises(Exception):
        t.score_without_model(spark, sf_small, model_path=path).count()


def test_score_latest_snapshot_once(spark, sf_small):
    history = scratch_path(spark, "history")
    first = t.score_latest_snapshot(spark, sf_small, history_path=history).collect()
    assert len(first) == 1
    assert first[0].pred_aqi == first[0].forecast_10min
    assert spark.read.parquet(history).count() == 1
    again = t.score_latest_snapshot(spark, sf_small, history_path=history).collect()
    assert again == []


def test_prototype_rounds_predictions(spark, sf_small):
    df = t.prototype_train_first_score_last(spark, sf_small)
    assert df.count() > 0
    bad = df.filter(F.bround("prediction", 0).cast("int") != F.col("prediction_int"))
    assert bad.count() == 0


def test_pipeline_settings_and_feature_order(spark, sf_small):
    from aerostat.schemas import FEATURES
    path = scratch_path(spark, "models/settings")
    forest.save(t.saved_model(spark, sf_small), path)
    loaded = forest.load(spark, path)
    assembler = [s for s in loaded.stages if s.__class__.__name__ == "VectorAssembler"][0]
    assert assembler.getInputCols() == [forest.MODEL_INPUT_PREFIX + c for c in FEATURES]
    rf = loaded.stages[-1]
    assert rf.getNumTrees == 100
    params = {p.name: v for p, v in rf.extractParamMap().items()}
    assert params["maxDepth"] == 7 and params["seed"] == 42 and params["impurity"] == "variance"
    assert params["maxBins"] == 32 and params["subsamplingRate"] == 1.0 and params["bootstrap"] is True
    assert params["featureSubsetStrategy"] == "onethird" and params["minInstancesPerNode"] == 1


def test_constant_label_is_reproduced(spark):
    # Rows made up for the test: varied readings, one label.
    rows = [(10.0 + i, 50.0 + i % 7, 1000.0 + i % 5, 1.0 + i % 3, (i * 10) % 100, 1.0 + i, 2.0 + i,
             100.0 + i, 0.5, 30.0 + i % 11, 3) for i in range(60)]
    df = spark.createDataFrame(rows, "temp double, humidity double, pressure double, wind_speed double, "
                                     "cloudiness int, pm2_5 double, pm10 double, co double, no2 double, "
                                     "o3 double, aqi int")
    model = forest.fit(df, num_trees=10, max_depth=4)
    preds = {r.pred_aqi for r in forest.predict(model, df).collect()}
    assert preds == {3.0}


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_model_free_queries_match_sql(spark, request, which):
    from tests.oracle import assert_same, duck
    data_dir = request.getfixturevalue(which)
    assert_same(t.assemble_features(spark, data_dir), duck(data_dir), t.ASSEMBLE_FEATURES_SQL)
    assert_same(t.score_without_model(spark, data_dir), duck(data_dir), t.SCORE_WITHOUT_MODEL_SQL)


def test_fit_gives_no_task_more_rows_of_a_larger_store(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(forest, "pipeline", lambda *settings: SimpleNamespace(fit=dealt.append))
    forest.fit(spark.range(4_000_000).select(*[F.col("id").alias(c) for c in FEATURES], F.lit(1).alias(LABEL)))
    assert dealt[0].groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 150_000

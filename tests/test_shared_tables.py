"""Jobs and streams that meet in one folder, store, history or model must not lose each other's rows."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.functions.json import is_json_object
from aerostat.model import forest
from aerostat.plans import collector, dashboard, training
from aerostat.sources import store
from aerostat.streaming import ingest


def document(snapshot_id: int | None, time: int = 1704067215) -> str:
    """A complete snapshot document made up for the test."""
    known = {} if snapshot_id is None else {"snapshot_id": snapshot_id}
    return json.dumps({
        **known, "timestamp": time,
        "weather": {"dt": time, "id": 7, "cod": 200, "main": {"temp": 20.5, "humidity": 60, "pressure": 1010},
                    "wind": {"speed": 2.5}, "clouds": {"all": 40}},
        "air": {"list": [{"dt": time, "main": {"aqi": 2},
                          "components": {"pm2_5": 9.5, "pm10": 20.0, "co": 150.0, "no2": 1.5, "o3": 30.0}}]}})


def land(root: str, name: str, *documents: str, modified: int = 1704070000) -> None:
    os.makedirs(f"{root}/landing", exist_ok=True)
    with open(f"{root}/landing/{name}", "w") as file:
        file.write("\n".join(documents) + "\n")
    os.utime(f"{root}/landing/{name}", (modified, modified))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="aerostat-shared-")


def ids(spark, path: str) -> list:
    return sorted(r.snapshot_id for r in store.read(spark, path).collect())


def test_old_files_are_ingested_after_a_restart(spark, root):
    target, checkpoint = scratch_path(spark, "store"), scratch_path(spark, "checkpoint")
    land(root, "snap_1_00.json", document(1))
    ingest.start_ingest(spark, root, target, checkpoint).awaitTermination()
    land(root, "snap_0_00.json", document(2), modified=1704070000 - 30 * 86400)
    ingest.start_ingest(spark, root, target, checkpoint).awaitTermination()
    assert ids(spark, target) == [1, 2]


def test_streams_and_jobs_share_a_store(spark, root):
    target, checkpoint = scratch_path(spark, "store"), scratch_path(spark, "checkpoint")
    land(root, "snap_1_00.json", document(1), document(1))
    ingest.start_ingest(spark, root, target, checkpoint).awaitTermination()
    collector.collect_landing(spark, root, target)
    assert ids(spark, target) == [1, 1, 1, 1]
    collector.dedupe_store(spark, target)
    assert ids(spark, target) == [1]
    land(root, "snap_2_00.json", document(2))
    ingest.start_ingest(spark, root, target, checkpoint).awaitTermination()
    assert ids(spark, target) == [1, 2]
    ingest.start_ingest(spark, root, target, scratch_path(spark, "checkpoint")).awaitTermination()
    assert ids(spark, target) == [1, 1, 1, 2, 2]


def test_plain_table_keeps_its_rows(spark):
    path = scratch_path(spark, "plain")
    spark.range(3).write.parquet(path)
    store.append(spark.range(3, 5), path)
    assert sorted(r.id for r in store.read(spark, path).collect()) == [0, 1, 2, 3, 4]
    by_day = scratch_path(spark, "by-day")
    spark.range(2).withColumn("day", F.col("id")).write.partitionBy("day").parquet(by_day)
    with pytest.raises(ValueError):
        store.append(spark.range(1), by_day)


def test_replayed_batch_replaces_its_rows(spark):
    path = scratch_path(spark, "replayed")
    for _ in range(2):
        store.append(spark.range(3), path, "stream", 4)
    assert store.read(spark, path).count() == 3


def test_only_whole_objects_count(spark):
    # Bodies made up for the test: whole objects, and texts that only start like one.
    whole = ['{"a":1}', '{"a": NaN}', ' {"a":\n {"b": [1, "]"]}} ', "{}", '{"a": "Infinity {"}', '{"INF": "INF"}']
    broken = ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1}] {}', '{"a": -Infinity}', '{"a":-INF}',
              '{"a":+INF}', '{},{"end":"1"}] junk', "[]", "", None]
    rows = spark.createDataFrame([(b,) for b in whole + broken], "body string")
    assert [r.ok for r in rows.select(is_json_object("body").alias("ok")).collect()] == [True] * len(whole) + [False] * len(broken)


def test_fit_depends_on_the_rows_alone(spark, sf_small):
    rows = training.training_rows(spark, sf_small)
    fits = [forest.fit(rows.repartition(n), num_trees=5, max_depth=4) for n in (2, 7)]
    scored = forest.predict(fits[1], forest.predict(fits[0], rows, "first"), "second")
    assert scored.filter("first <> second").count() == 0


def test_replaced_model_is_used(spark, sf_small):
    path, rows = scratch_path(spark, "model"), training.training_rows(spark, sf_small)
    totals = []
    for label in (F.col("aqi"), F.lit(5)):
        forest.save(forest.fit(rows.withColumn("aqi", label), num_trees=3, max_depth=3), path)
        totals.append(training.batch_score_observations(spark, sf_small, path).agg(F.avg("pred_aqi")).first()[0])
    assert totals[0] < totals[1] == 5


def test_trend_joins_before_it_expands(spark, sf_small):
    plan = dashboard.aqi_trend(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")


def test_rows_that_arrive_while_a_table_is_replaced_stay(spark):
    path = scratch_path(spark, "busy")
    store.append(spark.range(5), path)
    store.append(spark.range(5), path)
    planned = store.read(spark, path).distinct()
    store.append(spark.range(5, 8), path)
    assert sorted(r.id for r in store.replace_table(spark, planned, path).collect()) == list(range(8))
    # Rows from elsewhere replace the whole table.
    assert [r.id for r in store.replace_table(spark, spark.range(1), path).collect()] == [0]
    assert store.replace_table(spark, spark.range(2), scratch_path(spark, "new")).count() == 2

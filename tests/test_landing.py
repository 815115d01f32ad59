import json
import os
import tempfile

from aerostat.config import scratch_path
from aerostat.plans import collector
from aerostat.streaming import ingest, state


def _doc(sid, temp=21.5, ts=1704067215):
    # A snapshot document made up for the test.
    return json.dumps({
        "snapshot_id": sid, "timestamp": ts,
        "weather": {"dt": ts - 15, "id": 7, "cod": 200, "main": {"temp": temp, "humidity": 60, "pressure": 1010},
                    "wind": {"speed": 2.5}, "clouds": {"all": 40}},
        "air": {"list": [{"dt": ts, "main": {"aqi": 2},
                          "components": {"pm2_5": 9.5, "pm10": 20.0, "co": 150.0, "no2": 1.5, "o3": 30.0}}]},
    })


def _folder():
    # A landing folder made up for the test: good documents, a truncated one,
    # and files that are not snapshot files.
    root = tempfile.mkdtemp(prefix="aerostat-landing-")
    land = os.path.join(root, "landing")
    os.makedirs(land)
    files = {
        "snap_1_00.json": _doc(1) + "\n" + _doc(2) + "\n" + '{"snapshot_id": 3, "timestamp": 17' + "\n",
        "snap_2_00.json": "",
        "snap_3_00.JSON": _doc(4) + "\n",
        "notes.txt": _doc(5) + "\n",
        ".snap_4_00.json.tmp": _doc(6) + "\n",
        "_started": "",
    }
    for name, text in files.items():
        with open(os.path.join(land, name), "w") as fh:
            fh.write(text)
    return root


def test_ingest_restart_adds_nothing(spark):
    root = _folder()
    store = scratch_path(spark, "obs_stream")
    ckpt = scratch_path(spark, "ckpt")
    for _ in range(2):
        q = ingest.start_ingest(spark, root, store, ckpt)
        q.awaitTermination()
    assert sorted(r.snapshot_id for r in spark.read.parquet(store).collect()) == [1, 2]
    with open(os.path.join(root, "landing", "snap_9_00.json"), "w") as fh:
        fh.write(_doc(9) + "\n")
    ingest.start_ingest(spark, root, store, ckpt).awaitTermination()
    assert sorted(r.snapshot_id for r in spark.read.parquet(store).collect()) == [1, 2, 9]


def test_late_reading_never_replaces_a_newer_state(spark):
    root = tempfile.mkdtemp(prefix="aerostat-late-")
    land = os.path.join(root, "landing")
    os.makedirs(land)
    with open(os.path.join(land, "snap_2_00.json"), "w") as fh:
        fh.write(_doc(20, temp=30.0, ts=1704070000) + "\n")
    table, ckpt = scratch_path(spark, "latest"), scratch_path(spark, "ckpt")
    state.start_latest_state(spark, root, table, ckpt).awaitTermination()
    with open(os.path.join(land, "snap_1_00.json"), "w") as fh:
        fh.write(_doc(10, temp=10.0, ts=1704060000) + "\n")
    state.start_latest_state(spark, root, table, ckpt).awaitTermination()
    rows = state.read_latest_state(spark, table).collect()
    assert [(r.station_id, r.snapshot_id, r.temp) for r in rows] == [(7, 20, 30.0)]
    with open(os.path.join(land, "snap_3_00.json"), "w") as fh:
        fh.write(_doc(30, temp=40.0, ts=1704080000) + "\n")
    state.start_latest_state(spark, root, table, ckpt).awaitTermination()
    rows = state.read_latest_state(spark, table).collect()
    assert [(r.station_id, r.snapshot_id, r.temp) for r in rows] == [(7, 30, 40.0)]


def test_collector_appends_without_dedupe(spark):
    root = _folder()
    store = scratch_path(spark, "obs")
    collector.collect_landing(spark, root, store)
    collector.collect_landing(spark, root, store)
    assert sorted(r.snapshot_id for r in spark.read.parquet(store).collect()) == [1, 1, 2, 2]


def test_score_newest_landed_file_once(spark):
    from aerostat.plans import training

    root = _folder()
    newer = os.path.join(root, "landing", "snap_7_00.json")
    with open(newer, "w") as fh:
        fh.write(_doc(70, ts=1704070000) + "\n" + _doc(71, ts=1704070300) + "\n")
    os.utime(newer, (2_000_000_000, 2_000_000_000))
    history = scratch_path(spark, "history")
    missing_model = scratch_path(spark, "no-model")
    first = training.score_newest_landed_file(spark, root, missing_model, history).collect()
    assert [(r.file_name, r.snapshot_id, r.pred_aqi, r.pred_label) for r in first] == \
        [("snap_7_00.json", 71, None, "Unknown")]
    assert training.score_newest_landed_file(spark, root, missing_model, history).collect() == []
    assert spark.read.parquet(history).count() == 1


def test_train_first_score_last_on_the_folder(spark):
    from aerostat.plans import training

    root = tempfile.mkdtemp(prefix="aerostat-proto-")
    land = os.path.join(root, "landing")
    os.makedirs(land)
    with open(os.path.join(land, "snap_1_00.json"), "w") as fh:
        fh.write("\n".join(_doc(i, temp=10.0 + i) for i in range(5)) + "\n")
    with open(os.path.join(land, "snap_9_00.json"), "w") as fh:
        fh.write("\n".join(_doc(100 + i, temp=12.0) for i in range(3)) + "\n")
    rows = training.train_first_score_last_landed(spark, root).collect()
    assert sorted(r.snapshot_id for r in rows) == [100, 101, 102]
    assert len({r.prediction for r in rows}) == 1
    assert all(r.prediction_int == round(r.prediction) for r in rows)


def test_ingest_replay_after_crash_adds_no_duplicates(spark):
    root = _folder()
    for i in range(3):
        with open(os.path.join(root, "landing", f"snap_{20 + i}_00.json"), "w") as fh:
            fh.write(_doc(200 + i) + "\n")
    store, ckpt = scratch_path(spark, "obs"), scratch_path(spark, "ckpt")
    ingest.start_ingest(spark, root, store, ckpt, max_files_per_trigger=1).awaitTermination()
    first = sorted(r.snapshot_id for r in spark.read.parquet(store).collect())
    assert first == [1, 2, 200, 201, 202]
    commits = os.path.join(ckpt.replace("file:", ""), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest.start_ingest(spark, root, store, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(r.snapshot_id for r in spark.read.parquet(store).collect()) == first


def test_landed_responses_collect_like_the_backfill(spark, odd_dir):
    from aerostat.plans import producer
    from aerostat.schemas import OBS_COLUMNS
    from tests.oracle import spark_rows

    root = tempfile.mkdtemp(prefix="aerostat-produce-")
    producer.land_snapshots(spark, odd_dir, landing_dir=os.path.join(root, "landing"))
    collected = collector.collect_landing(spark, root, scratch_path(spark, "obs")).select(*OBS_COLUMNS)
    backfill = producer.flatten_responses_rows(spark.read.parquet(f"{odd_dir}/responses.parquet"))
    assert spark_rows(collected) == spark_rows(backfill.select(*OBS_COLUMNS))
    assert collected.count() > 0

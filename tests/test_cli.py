from aerostat.__main__ import jobs, main
from aerostat.streaming.state import read_latest_state


def test_jobs_cover_the_plans():
    names = set(jobs())
    for name in ("latest_aqi_per_station", "train_aqi_model", "station_health_report", "aqi_trend"):
        assert name in names
    assert "collect_landing" not in names


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs())


def test_serve_once_drains_the_landing_folder(spark, tmp_path):
    from aerostat.config import scratch_path
    from aerostat.model import forest
    from tests.test_landing import _doc

    land = tmp_path / "landing"
    land.mkdir()
    (land / "snap_1_00.json").write_text(_doc(1) + "\n" + _doc(2, temp=25.0) + "\n")
    # Training rows made up for the test.
    train = spark.createDataFrame(
        [(20.0 + i, 60.0, 1010.0, 2.5, 40, 9.5, 20.0, 150.0, 1.5, 30.0, 1 + i % 5) for i in range(20)],
        "temp double, humidity double, pressure double, wind_speed double, cloudiness int, pm2_5 double, "
        "pm10 double, co double, no2 double, o3 double, aqi int")
    model_path = scratch_path(spark, "model")
    forest.save(forest.fit(train, num_trees=3, max_depth=2), model_path)
    work = scratch_path(spark, "service")
    assert main(["serve", "--landing", str(tmp_path), "--model", model_path, "--work", work, "--once"]) == 0
    assert spark.read.parquet(f"{work}/observations").count() == 2
    assert read_latest_state(spark, f"{work}/latest_state").count() == 1

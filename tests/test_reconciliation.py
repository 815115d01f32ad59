import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import types as T

from aerostat.plans import collector, reconciliation
from aerostat.schemas import SNAPSHOT_SCHEMA
from tests.oracle import assert_same, duck

START = datetime(2026, 6, 1, tzinfo=timezone.utc)
FETCHED = "station_id long, polled_at timestamp, weather_status int, weather_body string, air_status int, air_body string"


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_recovered_readings(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = reconciliation.recover_lost_readings(spark, data_dir)
    assert_same(found, duck(data_dir), reconciliation.RECOVER_LOST_READINGS_SQL)
    measured = collector.first_reading(spark, data_dir).select("snapshot_id", "file_path")
    assert found.count() > 0 and found.join(measured, ["snapshot_id", "file_path"]).isEmpty()


def bodies(station: int | None, temp: float = 20.0, aqi: tuple[int, ...] = (2,)) -> tuple[dict, dict]:
    """Weather and air responses made up for the test."""
    weather = {"id": station, "main": {"temp": temp, "humidity": 60.0, "pressure": 1010.0}, "wind": {"speed": 2.5}, "clouds": {"all": 40}}
    components = {"pm2_5": 9.5, "pm10": 20.0, "co": 150.0, "no2": 1.5, "o3": 30.0}
    return weather, {"list": [{"main": {"aqi": a}, "components": components} for a in aqi]}


def fetched(key: int, minute: int, station: int = 1, **values) -> tuple:
    weather, air = bodies(station, **values)
    return key, station, START + timedelta(minutes=minute, microseconds=700_000), 200, json.dumps(weather), 200, json.dumps(air)


def test_reconciled_polls(spark, tmp_path):
    polls = [fetched(1, 0), fetched(2, 1), fetched(3, 2), fetched(4, 3, aqi=(2, 3)), fetched(6, 9, aqi=(2, 2)),
             (5, 1, START + timedelta(minutes=4), None, None, None, None)]
    second = lambda minute: int(START.timestamp()) + 60 * minute

    def landed(key: int, minute: int | None, name: str, **values) -> str:
        weather, air = bodies(1, **values)
        return json.dumps({"snapshot_id": key, "timestamp": None if minute is None else second(minute), "weather": weather, "air": air, "file_path": name})

    documents = [
        landed(1, 0, "a"), landed(1, 0, "a"), landed(1, 0, "b"),  # repeated in a file and landed again: still the same readings
        landed(3, 2, "a", temp=21.0), landed(4, 3, "a", aqi=(2,)), landed(6, 9, "a", aqi=(2, 2)),
        json.dumps({"snapshot_id": 5, "timestamp": second(4), "file_path": "a"}),
        landed(7, 0, "a"), landed(8, 9, "c"), landed(9, 10, "c"), landed(10, None, "c"),  # not logged; 9 and 10 are outside the log's time
    ]
    spark.createDataFrame(polls, f"snapshot_id long, {FETCHED}").write.parquet(f"{tmp_path}/polls.parquet")
    spark.createDataFrame([(d,) for d in documents], "value string").write.text(f"{tmp_path}/lines")
    schema = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("file_path", T.StringType())])
    spark.read.schema(schema).json(f"{tmp_path}/lines").write.parquet(f"{tmp_path}/snapshots.parquet")
    assert sorted(map(tuple, reconciliation.reconcile_polls(spark, str(tmp_path)).collect())) == [
        (1, 2, 1, 1, "ok"), (2, 0, 1, 0, "not landed"), (3, 1, 1, 1, "altered"), (4, 1, 2, 1, "altered"), (5, 1, 0, 0, "ok"),
        (6, 1, 2, 2, "ok"), (7, 1, 0, 1, "not fetched"), (8, 1, 0, 1, "not fetched")]


def test_fetched_responses_reach_the_dashboard(spark, tmp_path):
    rows = [fetched(n, n, station=1 + n % 2, temp=10.0 + n, aqi=(1 + n % 2 * 3, 5)) for n in range(40)]
    rows += [rows[-1][:3] + (500, "{}", 200, rows[-1][6]), fetched(50, 50, station=1, aqi=()), fetched(51, 5, station=3, aqi=(4,))]
    spark.createDataFrame(rows, f"response_id long, {FETCHED}").write.parquet(f"{tmp_path}/responses.parquet")
    found = {r.station_id: r for r in reconciliation.fetch_to_dashboard(spark, str(tmp_path)).collect()}
    second = lambda minute: int(START.timestamp()) + 60 * minute
    # Responses without a complete reading are not scored, and of two readings only the first is.
    assert {s: (r.scored, r.time_epoch, r.aqi) for s, r in found.items()} == {1: (20, second(38), 1), 2: (20, second(39), 4), 3: (1, second(5), 4)}
    names = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
    for r in found.values():
        assert 1 <= r.pred_aqi <= 5 and r.forecast_10min == r.pred_aqi and r.pred_label == names[round(r.pred_aqi)]


def joined_rows(frame) -> int:
    """The most rows that a join of the executed plan has put out."""
    def most(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return most(plan.executedPlan())
        if name.endswith("QueryStage"):
            return most(plan.plan())
        own = plan.metrics().apply("numOutputRows").value() if "Join" in name else 0
        children = plan.children()
        return max([own, *(most(children.apply(i)) for i in range(children.size()))])

    frame.collect()
    return most(frame._jdf.queryExecution().executedPlan())


def test_busy_hour_is_not_paired_row_by_row(spark, tmp_path, monkeypatch):
    """Made-up polls of one station: 300 readings and 300 lost ones within an hour."""
    documents = []
    for second in range(600):
        weather, air = bodies(1, aqi=(1 + second % 5,))
        documents.append(json.dumps({"snapshot_id": second, "timestamp": 3_600_000 + second, "weather": weather, "file_path": "a",
                                     **({} if second % 2 else {"air": air})}))
    spark.createDataFrame([(d,) for d in documents], "value string").write.text(f"{tmp_path}/lines")
    schema = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("file_path", T.StringType())])
    spark.read.schema(schema).json(f"{tmp_path}/lines").write.parquet(f"{tmp_path}/snapshots.parquet")
    monkeypatch.setattr(reconciliation.store, "write_table", lambda spark, rows, path: rows)
    found = reconciliation.recover_lost_readings(spark, str(tmp_path))
    assert joined_rows(found) <= 600
    assert sorted((r.snapshot_id, r.source_id, r.aqi) for r in found.collect()) == [(i, i - 1, 1 + (i - 1) % 5) for i in range(1, 600, 2)]

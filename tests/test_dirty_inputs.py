from pyspark.sql import functions as F

from aerostat.operators import flatten as fl
from aerostat.plans import producer
from aerostat.schemas import SNAPSHOT_SCHEMA

# Snapshot documents made up for the test, one per dirty case.
GOOD = ('{"snapshot_id": %d, "timestamp": 1704067215, "weather": {"dt": 1704067200, "id": 7, "cod": 200, '
        '"main": {"temp": %s, "humidity": %s, "pressure": 1009}, "wind": {"speed": 3.1}, '
        '"clouds": {"all": %s}}, "air": {"list": [{"dt": 1704067200, "main": {"aqi": 2}, '
        '"components": {"pm2_5": 12.5, "pm10": 27.0, "co": 120.25, "no2": 0.4, "o3": 41.0}}]}}')


def _flatten_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    docs = df.select(F.from_json("t", SNAPSHOT_SCHEMA).alias("d")).select("d.*")
    return fl.flatten(docs)


def test_dirty_values(spark):
    cases = {
        1: ("29", "70", "40", 1),          # integer in a double field reads as a double
        2: ("29.5", "70", "40.5", 0),      # fraction in an int field is null
        3: ("29.5", '"75"', "40", 0),      # text in a double field is null
        4: ("NaN", "70", "40", 0),         # NaN is dropped
        5: ("Infinity", "70", "40", 1),    # infinity is kept
    }
    texts = [GOOD % (k, t, h, c) for k, (t, h, c, _) in cases.items()]
    texts += ['{"cod": 401}', "{}", '{"snapshot_id": 9, "timestamp": 17', ""]
    rows = _flatten_texts(spark, texts).groupBy("snapshot_id").count().collect()
    got = {r.snapshot_id: r["count"] for r in rows}
    assert got == {k: 1 for k, (*_, n) in cases.items() if n == 1}


def test_incomplete_and_rejects_cover_every_reading(spark):
    texts = [GOOD % (k, "29.5", "70", "40") for k in range(3)]
    texts.append(GOOD.replace('"o3": 41.0', '"o3": null') % (3, "1", "2", "3"))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    docs = df.select(F.from_json("t", SNAPSHOT_SCHEMA).alias("d")).select("d.*").withColumn("file_path", F.lit("f.json"))
    bad = fl.incomplete_readings(docs).collect()
    assert [(r.snapshot_id, r.bad_columns) for r in bad] == [(3, ["o3"])]
    rejects = fl.snapshot_rejects(docs).collect()
    assert [(r.snapshot_id, r.reason) for r in rejects] == [(3, "incomplete")]


def test_envelope_round_trip(spark):
    # A response row made up for the test, with a NaN and a text number in the body.
    body_w = '{"main": {"temp": NaN, "humidity": "75"}, "id": 3}'
    body_a = '{"list": []}'
    df = spark.createDataFrame(
        [(1, 3, "2024-01-01 00:00:15.9", 200, body_w, 200, body_a)],
        "response_id long, station_id long, polled_at string, weather_status int, weather_body string, "
        "air_status int, air_body string").withColumn("polled_at", F.to_timestamp("polled_at"))
    stamped = producer.snapshot_envelope_frame(df).first().snapshot
    legacy = producer.snapshot_envelope_frame(df, stamped=False).first().snapshot
    assert stamped.startswith('{"timestamp": 1704067215, "weather": ' + body_w)
    assert '"timestamp"' not in legacy and body_w in legacy and body_a in legacy

import math

from aerostat.functions import aqi, time
from aerostat.functions.json import guarded, usable

NAN = float("nan")
INF = float("inf")


def _one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_round_label_and_display(spark):
    values = [0.5, 1.0, 1.5, 2.5, 3.0, 4.5, 5.0, 5.5, 0.4, 0.6, 2.4, None, NAN, INF, -INF]
    rows = _one_col(spark, values).select(
        "v", aqi.aqi_round("v").alias("r"), aqi.aqi_label("v").alias("l"),
        aqi.aqi_label_exact("v").alias("e"), aqi.aqi_display("v").alias("d")).collect()
    got = {("nan" if r.v is not None and math.isnan(r.v) else r.v): (r.r, r.l, r.e, r.d) for r in rows}
    assert got[0.5] == (0, "Unknown", "Unknown", "0 (Unknown)")
    assert got[1.0] == (1, "Good", "Good", "1 (Good)")
    assert got[1.5] == (2, "Fair", "Unknown", "2 (Fair)")
    assert got[2.5] == (2, "Fair", "Unknown", "2 (Fair)")
    assert got[3.0] == (3, "Moderate", "Moderate", "3 (Moderate)")
    assert got[4.5] == (4, "Poor", "Unknown", "4 (Poor)")
    assert got[5.0] == (5, "Very Poor", "Very Poor", "5 (Very Poor)")
    assert got[5.5] == (6, "Unknown", "Unknown", "6 (Unknown)")
    assert got[0.4][0] == 0 and got[0.6][0] == 1 and got[2.4][2] == "Unknown"
    assert got[None] == (None, "Unknown", "Unknown", None)
    assert got["nan"][:3] == (None, "Unknown", "Unknown")
    assert got[INF][:3] == (None, "Unknown", "Unknown")


def test_class_name_of_ints(spark):
    rows = _one_col(spark, [1, 2, 3, 4, 5, 0, 6, None], "int").select(aqi.class_name("v").alias("n")).collect()
    assert [r.n for r in rows] == ["Good", "Fair", "Moderate", "Poor", "Very Poor", "Unknown", "Unknown", "Unknown"]


def test_epoch_to_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([(1780272557,)], "t long").select(
            time.epoch_to_time("t").alias("ts"), time.utc_day("t").alias("d"),
            time.shift_time(time.epoch_to_time("t")).alias("ahead")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(row.ts) == "2026-06-01 00:09:17"
    assert str(row.d) == "2026-06-01"
    assert str(row.ahead) == "2026-06-01 00:19:17"


def test_response_guard_on_dirty_bodies(spark):
    # Bodies made up for the test: valid, NaN, mistyped, truncated, empty, HTML, array, error status.
    bodies = [
        (200, '{"main": {"temp": 1.5}}', True),
        (200, '{"main": {"humidity": NaN}}', True),
        (200, '{"main": {"humidity": "75"}, "clouds": {"all": 40.5}}', True),
        (200, '{"main": {"temp": 1', False),
        (200, "", False),
        (200, "<html>502</html>", False),
        (200, '[{"a": 1}]', False),
        (200, '{"a": 1} trailing', False),
        (401, '{"cod": 401, "message": "invalid key"}', False),
        (None, None, False),
        (200, None, False),
    ]
    df = spark.createDataFrame([(s, b) for s, b, _ in bodies], "s int, b string")
    rows = df.select(usable("s", "b").alias("ok"), guarded("s", "b").alias("doc")).collect()
    for (s, b, want), r in zip(bodies, rows):
        assert r.ok is want, (s, b)
        assert r.doc == (b if want else "{}")

"""The flatten operators against a plain-Python version of their rules, on random documents."""

import math
import random

from aerostat.operators import flatten as fl
from aerostat.schemas import OBS_COLUMNS, SNAPSHOT_SCHEMA

NAN, INF = float("nan"), float("inf")


def _maybe(rnd, value, p_null=0.08):
    return None if rnd.random() < p_null else value


def _num(rnd):
    r = rnd.random()
    if r < 0.05:
        return NAN
    if r < 0.08:
        return INF if rnd.random() < 0.5 else -INF
    return _maybe(rnd, round(rnd.uniform(-10, 300), 2))


def _doc(rnd, sid):
    # Documents made up for the test, with gaps at every level of nesting.
    weather = _maybe(rnd, {
        "dt": _maybe(rnd, 1_700_000_000 + sid), "id": _maybe(rnd, rnd.randint(1, 5)),
        "name": "x", "cod": _maybe(rnd, rnd.choice([200, 200, 200, 401])),
        "main": _maybe(rnd, {"temp": _num(rnd), "humidity": _num(rnd), "pressure": _num(rnd)}),
        "wind": _maybe(rnd, {"speed": _num(rnd)}),
        "clouds": _maybe(rnd, {"all": _maybe(rnd, rnd.randint(0, 100))}),
    }, 0.05)
    readings = [_maybe(rnd, {
        "dt": 1, "main": _maybe(rnd, {"aqi": _maybe(rnd, rnd.randint(1, 5))}),
        "components": _maybe(rnd, {k: _num(rnd) for k in ("pm2_5", "pm10", "co", "no2", "o3")}),
    }, 0.05) for _ in range(rnd.choice([0, 1, 1, 1, 2, 4]))]
    air = _maybe(rnd, {"list": _maybe(rnd, readings, 0.05)}, 0.05)
    return {"snapshot_id": sid, "timestamp": _maybe(rnd, 1_700_000_100 + sid, 0.05), "weather": weather, "air": air}


def _get(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p)
    return d


def _expected(docs):
    rows = []
    for d in docs:
        lst = _get(d, "air", "list") or []
        for pos, e in enumerate(lst):
            vals = {
                "time_epoch": d["timestamp"], "temp": _get(d, "weather", "main", "temp"),
                "humidity": _get(d, "weather", "main", "humidity"),
                "pressure": _get(d, "weather", "main", "pressure"),
                "wind_speed": _get(d, "weather", "wind", "speed"),
                "cloudiness": _get(d, "weather", "clouds", "all"), "aqi": _get(e, "main", "aqi"),
                **{k: _get(e, "components", k) for k in ("pm2_5", "pm10", "co", "no2", "o3")},
            }
            bad = [c for c in OBS_COLUMNS if vals[c] is None or (isinstance(vals[c], float) and math.isnan(vals[c]))]
            rows.append((d["snapshot_id"], pos, tuple(vals[c] for c in OBS_COLUMNS), bad))
    return rows


def _key(values):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)


def test_flatten_matches_python(spark):
    rnd = random.Random(11)
    docs = [_doc(rnd, i) for i in range(400)]
    df = spark.createDataFrame(docs, SNAPSHOT_SCHEMA)
    expected = _expected(docs)

    got_ok = sorted((r.snapshot_id, r.pos, _key(tuple(r[c] for c in OBS_COLUMNS)))
                    for r in fl.flatten(df, with_pos=True).collect())
    want_ok = sorted((sid, pos, _key(vals)) for sid, pos, vals, bad in expected if not bad)
    assert got_ok == want_ok

    with_path = df.withColumn("file_path", df.snapshot_id.cast("string"))
    got_bad = sorted((r.snapshot_id, r.pos, tuple(r.bad_columns)) for r in fl.incomplete_readings(with_path).collect())
    want_bad = sorted((sid, pos, tuple(bad)) for sid, pos, vals, bad in expected if bad)
    assert got_bad == want_bad

    first = {r.snapshot_id: r.pos for r in fl.first_reading(with_path).collect()}
    want_first = {}
    for sid, pos, vals, bad in expected:
        if not bad and sid not in want_first:
            want_first[sid] = pos
    assert first == want_first

    rejected = {r.snapshot_id for r in fl.snapshot_rejects(with_path).collect()}
    assert rejected == {d["snapshot_id"] for d in docs} - set(want_first)

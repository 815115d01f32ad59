import math
from collections import defaultdict

import pytest

from aerostat.config import scratch_path
from aerostat.model import forest
from aerostat.plans import verification
from aerostat.schemas import OBS_COLUMNS


def test_forecaster_against_plain_python(spark, sf_small):
    history = spark.read.parquet(f"{sf_small}/model_history.parquet")
    readings = {tuple(r) for r in history.select("station_id", "snapshot_id", *OBS_COLUMNS).collect()}
    at, aqi = 2 + OBS_COLUMNS.index("time_epoch"), 2 + OBS_COLUMNS.index("aqi")
    seen = defaultdict(dict)
    for r in readings:
        seen[r[0]][r[at]] = max(r[aqi], seen[r[0]].get(r[at], 0))
    times = [r[at] for r in readings]
    cut = min(times) + 0.8 * (max(times) - min(times))
    train, test = [], []
    for r in readings:
        later = next((t for t in range(r[at] + 600, r[at] + 901) if t in seen[r[0]]), None)
        if later is not None and later < cut:
            train.append(seen[r[0]][later])
        if later is not None and r[at] >= cut:
            test.append((r[aqi], seen[r[0]][later]))
    mean = sum(train) / len(train)
    rmse = lambda errors: math.sqrt(sum(e * e for e in errors) / len(test))

    path = scratch_path(spark, "forecaster")
    found = verification.train_forecaster(spark, sf_small, path).first()
    assert (found.train_rows, found.test_rows) == (len(train), len(test))
    assert found.baseline_rmse == pytest.approx(rmse([mean - y for _, y in test]))
    assert found.current_rmse == pytest.approx(rmse([x - y for x, y in test]))
    assert found.test_rmse < found.baseline_rmse and forest.load(spark, path) is not None

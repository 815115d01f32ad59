import pytest

from aerostat.plans import collector as c
from aerostat.sources import store
from tests.oracle import assert_same, duck

CASES = [
    (c.project_weather, c.PROJECT_WEATHER_SQL),
    (c.explode_air_readings, c.EXPLODE_AIR_READINGS_SQL),
    (c.project_air, c.PROJECT_AIR_SQL),
    (c.drop_incomplete, c.DROP_INCOMPLETE_SQL),
    (c.collect_snapshots_table, c.COLLECT_OBSERVATIONS_SQL),
    (c.collect_provider_time, c.COLLECT_PROVIDER_TIME_SQL),
    (c.incomplete_reading_rejects, c.INCOMPLETE_READING_REJECTS_SQL),
    (c.snapshot_rejects, c.SNAPSHOT_REJECTS_SQL),
    (c.feature_rows, c.FEATURE_ROWS_SQL),
    (c.first_reading, c.FIRST_READING_SQL),
    (c.source_file_name, c.SOURCE_FILE_NAME_SQL),
    (c.latest_aqi_per_station, c.LATEST_AQI_PER_STATION_SQL),
]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_reject_laws(spark, odd_dir):
    snaps = spark.read.parquet(f"{odd_dir}/snapshots.parquet")
    total = snaps.selectExpr("coalesce(sum(size(air.list)) filter (where size(air.list) > 0), 0)").first()[0]
    kept = c.collect_snapshots_table(spark, odd_dir).count()
    rejected = c.incomplete_reading_rejects(spark, odd_dir).count()
    assert kept + rejected == total


def test_dedupe_store_replaces_in_place(spark, odd_dir):
    from aerostat.config import scratch_path
    store_path = scratch_path(spark, "store")
    spark.read.parquet(f"{odd_dir}/observations.parquet").write.parquet(store_path)
    assert_same(c.dedupe_store(spark, store_path), duck(odd_dir), c.DEDUPE_OBSERVATIONS_SQL)
    assert_same(store.read(spark, store_path), duck(odd_dir), c.DEDUPE_OBSERVATIONS_SQL)


def test_day_partitions_prune(spark, sf_small):
    from pyspark.sql import functions as F

    from aerostat.config import scratch_path
    from aerostat.functions.time import utc_day
    path = scratch_path(spark, "by_day")
    obs = spark.read.parquet(f"{sf_small}/observations.parquet")
    store.write_by_day(spark, obs, path)
    some = store.read_days(spark, path, "2026-05-01", "2026-05-03")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = obs.filter(utc_day("time_epoch").between(F.lit("2026-05-01").cast("date"),
                                                    F.lit("2026-05-03").cast("date"))).count()
    assert some.count() == want > 0
    assert store.read_days(spark, path, "1999-01-01", "1999-01-02").count() == 0


def test_replace_table_keeps_the_previous_version(spark):
    import glob

    from aerostat.config import scratch_path
    path = scratch_path(spark, "table")
    spark.range(5).write.parquet(path)
    back = store.replace_table(spark, spark.read.parquet(path).filter("id % 2 = 0"), path)
    assert sorted(r.id for r in back.collect()) == [0, 2, 4]
    previous = glob.glob(path.replace("file:", "") + ".previous-*")
    assert len(previous) == 1
    assert spark.read.parquet(previous[0]).count() == 5

import pytest
from pyspark.sql import functions as F

from aerostat.plans import dashboard as d
from aerostat.plans import files as f
from aerostat.plans import monitoring as m
from aerostat.plans import observations as o
from aerostat.plans import producer as p
from tests.oracle import assert_same, duck

CASES = [
    (f.newest_file, f.NEWEST_FILE_SQL),
    (f.first_file_by_name, f.FIRST_FILE_BY_NAME_SQL),
    (f.last_file_by_name, f.LAST_FILE_BY_NAME_SQL),
    (f.landing_file_audit, f.LANDING_FILE_AUDIT_SQL),
    (f.late_landed_snapshots, f.LATE_LANDED_SNAPSHOTS_SQL),
    (f.duplicate_snapshot_report, f.DUPLICATE_SNAPSHOT_REPORT_SQL),
    (p.response_guard, p.RESPONSE_GUARD_SQL),
    (p.response_failure_summary, p.RESPONSE_FAILURE_SUMMARY_SQL),
    (m.provider_clock_lag, m.PROVIDER_CLOCK_LAG_SQL),
    (m.provider_clock_regressions, m.PROVIDER_CLOCK_REGRESSIONS_SQL),
    (m.poll_gap_report, m.POLL_GAP_REPORT_SQL),
    (m.station_directory, m.STATION_DIRECTORY_SQL),
    (d.aqi_round, d.AQI_ROUND_SQL),
    (d.aqi_label, d.AQI_LABEL_SQL),
    (d.aqi_label_exact, d.AQI_LABEL_EXACT_SQL),
    (d.epoch_to_time_query, d.EPOCH_TO_TIME_SQL),
    (d.shift_horizon, d.SHIFT_HORIZON_SQL),
    (d.prediction_delta, d.PREDICTION_DELTA_SQL),
    (d.format_metrics, d.FORMAT_METRICS_SQL),
    (d.aqi_display, d.AQI_DISPLAY_SQL),
    (d.forecast_consistency_check, d.FORECAST_CONSISTENCY_CHECK_SQL),
    (d.min_history_gate, d.MIN_HISTORY_GATE_SQL),
    (d.dedupe_history, d.DEDUPE_HISTORY_SQL),
    (d.weather_trend, d.WEATHER_TREND_SQL),
    (d.aqi_trend, d.AQI_TREND_SQL),
    (d.prediction_error_by_station, d.PREDICTION_ERROR_BY_STATION_SQL),
    (d.prediction_label_confusion, d.PREDICTION_LABEL_CONFUSION_SQL),
    (o.observation_store_scan, o.OBSERVATION_STORE_SCAN_SQL),
    (o.partition_observations_by_day, o.PARTITION_OBSERVATIONS_BY_DAY_SQL),
    (o.daily_station_summary, o.DAILY_STATION_SUMMARY_SQL),
    (o.label_distribution, o.LABEL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


PRODUCER_CASES = [
    (p.parse_snapshot_bodies, p.PARSE_SNAPSHOT_BODIES_SQL),
    (p.flatten_responses, p.FLATTEN_RESPONSES_SQL),
    (p.land_snapshots, p.LAND_SNAPSHOTS_SQL),
    (p.snapshot_envelope, p.SNAPSHOT_ENVELOPE_SQL),
]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("fn,sql", PRODUCER_CASES, ids=[fn.__name__ for fn, _ in PRODUCER_CASES])
def test_producer_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


OWN_CASES = [
    (m.station_health_report, m.STATION_HEALTH_REPORT_SQL),
    (d.model_drift_by_day, d.MODEL_DRIFT_BY_DAY_SQL),
    (m.aqi_class_transitions, m.AQI_CLASS_TRANSITIONS_SQL),
    (m.station_name_changes, m.STATION_NAME_CHANGES_SQL),
    (m.landing_volume_by_hour, m.LANDING_VOLUME_BY_HOUR_SQL),
]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
@pytest.mark.parametrize("fn,sql", OWN_CASES, ids=[fn.__name__ for fn, _ in OWN_CASES])
def test_own_reports_match_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_prototype_variants(spark, odd_dir):
    trend = d.aqi_trend(spark, odd_dir, prototype=True)
    assert {r.series for r in trend.select("series").distinct().collect()} == {"actual", "predicted"}
    assert trend.filter("series = 'predicted' and value is not null and value != round(value)").count() == 0
    texts = d.format_metrics(spark, odd_dir, prototype=True)
    assert "o3_text" not in texts.columns
    sample = texts.filter("humidity_text is not null and humidity_text not in ('nan', 'inf')").first()
    assert "." in sample.humidity_text


def test_upsert_latest_merges_and_is_idempotent(spark, odd_dir):
    from pyspark.sql import functions as F

    from aerostat.config import scratch_path
    table = scratch_path(spark, "latest")
    spark.read.parquet(f"{odd_dir}/observations.parquet").select(
        "station_id", "time_epoch", "snapshot_id", "aqi", "pm2_5", F.lit("existing").alias("source")
    ).write.parquet(table)
    batch = o.landed_batch(spark, odd_dir)
    assert_same(o.upsert_latest(spark, table, batch), duck(odd_dir), o.UPSERT_LATEST_READINGS_SQL)
    assert_same(o.upsert_latest(spark, table, batch), duck(odd_dir), o.UPSERT_LATEST_READINGS_SQL)


def test_station_directory_name_rules(spark, tmp_path):
    from aerostat.schemas import SNAPSHOT_SCHEMA
    # Station names made up for the test: blanks, a case variant tied with the original, nulls.
    names = [(1, " Alpha"), (1, "Alpha "), (1, "alpha"), (1, "alpha"), (1, "Beta"), (2, None), (2, None)]
    docs = [{"snapshot_id": i, "timestamp": 1_700_000_000 + i,
             "weather": {"id": sid, "name": name, "dt": 1, "cod": 200}, "air": None}
            for i, (sid, name) in enumerate(names)]
    df = spark.createDataFrame(docs, SNAPSHOT_SCHEMA)
    df.withColumn("file_path", df.snapshot_id.cast("string")).write.parquet(str(tmp_path / "snapshots.parquet"))
    got = {r.station_id: (r.name, r.snapshots, r.first_poll, r.last_poll)
           for r in m.station_directory(spark, str(tmp_path)).collect()}
    assert got == {1: ("Alpha", 5, 1_700_000_000, 1_700_000_004), 2: (None, 2, 1_700_000_005, 1_700_000_006)}


def test_file_pickers_on_made_up_listing(spark, tmp_path):
    import datetime as dt
    # A folder listing made up for the test: a time tie, a zero-byte file, non-snapshot names.
    t0 = dt.datetime(2026, 6, 1, 12, 0, 0)
    rows = [("landing/snap_b.json", t0, 10), ("landing/snap_c.json", t0, 10),
            ("landing/snap_z.json", t0 + dt.timedelta(hours=1), 0),
            ("landing/snap_y.JSON", t0 + dt.timedelta(hours=2), 10),
            ("landing/snap_x.json.tmp", t0 + dt.timedelta(hours=3), 10),
            ("landing/snap_a.json", t0 - dt.timedelta(hours=1), 10)]
    spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes long") \
        .write.parquet(str(tmp_path / "landed_files.parquet"))
    d = str(tmp_path)
    assert [r.file_path for r in f.newest_file(spark, d).collect()] == ["landing/snap_c.json"]
    assert [r.file_path for r in f.first_file_by_name(spark, d).collect()] == ["landing/snap_a.json"]
    assert [r.file_path for r in f.last_file_by_name(spark, d).collect()] == ["landing/snap_c.json"]


def test_thresholds_are_strict(spark, tmp_path):
    import datetime as dt

    from aerostat.schemas import SNAPSHOT_SCHEMA
    base = 1_780_000_000
    # Snapshots and a listing made up for the test, placed exactly at and just past the thresholds.
    polls = [base, base + 3600, base + 3600 + 3601]
    docs = [{"snapshot_id": i, "timestamp": t, "weather": {"id": 5, "dt": t, "cod": 200}, "air": None}
            for i, t in enumerate(polls)]
    snaps = spark.createDataFrame(docs, SNAPSHOT_SCHEMA)
    path_of = {0: "landing/a.json", 1: "landing/b.json", 2: "landing/b.json"}
    snaps = snaps.withColumn("file_path", F.create_map(*[x for k, v in path_of.items()
                                                         for x in (F.lit(k), F.lit(v))])[F.col("snapshot_id")])
    snaps.write.parquet(str(tmp_path / "snapshots.parquet"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    landed = [("landing/a.json", epoch + dt.timedelta(seconds=base + 3600)),
              ("landing/b.json", epoch + dt.timedelta(seconds=base + 3600 + 3600, microseconds=1))]
    spark.createDataFrame([(p, t, 1) for p, t in landed], "file_path string, modified_at timestamp, size_bytes long") \
        .write.parquet(str(tmp_path / "landed_files.parquet"))
    d = str(tmp_path)
    late = {r.snapshot_id: r.delay_seconds for r in f.late_landed_snapshots(spark, d).collect()}
    assert late == {1: 3600}
    gaps = [(r.gap_start, r.gap_end) for r in m.poll_gap_report(spark, d).collect()]
    assert gaps == [(base + 3600, base + 3600 + 3601)]

"""Plan shapes that keep the jobs fast on large inputs."""

import pytest

from aerostat.plans import collector, dashboard, files, monitoring, observations, producer, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fn", [collector.latest_aqi_per_station, collector.first_reading, training.score_without_model])
def test_flatten_reads_only_declared_leaves(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    schema = plan[plan.index("ReadSchema"):]
    for unused in ("feels_like", "gust", "so2", "nh3", "message", "timezone"):
        assert unused not in schema.split("]")[0], unused


def test_last_rows_limit_runs_map_side(spark, sf_small):
    plan = _plan(dashboard.recent_rows(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_is_a_partial_aggregate(spark, sf_small):
    assert "partial_max" in _plan(collector.latest_aqi_per_station(spark, sf_small))
    assert "partial_max_by" in _plan(dashboard.latest_observation(spark, sf_small))


def test_ordered_comparisons_split_each_station(spark, sf_small):
    for fn in (monitoring.provider_clock_regressions, monitoring.poll_gap_report):
        plan = _optimized(fn(spark, sf_small))
        windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
        assert windows and all("_bucket" in line for line in windows), windows


JOBS = [
    collector.first_reading, collector.snapshot_rejects, collector.latest_aqi_per_station,
    files.late_landed_snapshots, files.landing_file_audit, producer.response_guard,
    producer.response_failure_summary, monitoring.station_directory, monitoring.station_health_report,
    monitoring.aqi_class_transitions, dashboard.aqi_overview, dashboard.aqi_trend, dashboard.min_history_gate,
    observations.daily_station_summary, observations.pollutant_quantiles_approx,
    observations.label_distribution, training.batch_score_observations, training.score_without_model,
]


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_no_pairwise_joins_or_row_udfs(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned

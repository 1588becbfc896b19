"""Plan shape of the daily metrics: built-in expressions only, pushed-down scan
filters, and no per-minute expansion."""

import pytest

from viewlens.plans import timeline_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "job",
    ["viewership_hours", "top_channels", "average_viewing_duration", "reach_and_trp", "device_daily_minutes"],
)
def test_daily_metric_plans(spark, folder, job):
    plan = _plan(getattr(timeline_jobs, job)(spark, folder))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Intervals are cut into days (a short sequence of day numbers); no sequence steps by minutes.
    assert "sequence(" in plan and ", 60," not in plan and "INTERVAL '1' MINUTE" not in plan
    assert "PushedFilters: [IsNotNull(eventdate), GreaterThanOrEqual(eventdate,2024-01-01)" in plan


def test_metrics_skip_program_lookup(spark, folder):
    plan = _plan(timeline_jobs.viewership_hours(spark, folder))
    assert "programs.parquet" not in plan
    assert "programs.parquet" in _plan(timeline_jobs.program_stats(spark, folder))


def test_box_shuffles(spark, folder):
    """Raw rows are shuffled once, by box and minute, after map-side dedup (a hot
    box id spreads over its minutes); the per-box window then shuffles at most
    one row per box-minute."""
    import re

    plan = _plan(timeline_jobs.viewership_hours(spark, folder))
    by_minute = re.findall(r"hashpartitioning\(mac#\d+, minute_secs#\d+L?, \d+\)", plan)
    by_box = re.findall(r"hashpartitioning\(mac#\d+, \d+\)", plan)
    assert len(by_minute) == 1 and len(by_box) == 1
    assert "partial_max" in plan

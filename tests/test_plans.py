"""Physical-plan checks: no Python in the hot path, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from hydrorank.operators import quality as q
from hydrorank.plans import drought, quality, ranking
from hydrorank.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    quality.non_potability_score_query, quality.parameter_failure_rates_query, drought.reservoir_risk_query,
    drought.widening_radius_join_query, drought.station_risk_query, ranking.top_sections_query,
])
def test_no_python_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_register_scan_prunes_columns_and_pushes_the_parameter_list(spark, sf001):
    lines = q.read_quality_register(Tables(spark, sf001).water_readings).select("city", "value")
    text = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(parameter" in text
    scan = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "operator" not in scan and "laboratory" not in scan and "network" not in scan


def test_register_lines_are_shuffled_once_before_the_city_rollup(spark, sf001):
    lines = q.read_quality_register(Tables(spark, sf001).water_readings)
    keyed = lines.where(lines.city.isNotNull() & lines.sample_date.isNotNull()).repartition("city", "sample_date")
    per_city = q.municipal_quality(q.summarize_latest(q.latest_readings(keyed)))
    text = per_city._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") <= 2, text

"""Every query that has reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from hydrorank.plans import audit, drought, lookup, quality, ranking
from hydrorank.plans.drought_sql import REFERENCE_SQL as DROUGHT_SQL
from hydrorank.plans.quality_sql import REFERENCE_SQL as QUALITY_SQL
from hydrorank.plans.ranking_sql import REFERENCE_SQL as RANKING_SQL
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = {
    "read_reservoir_levels": drought.read_reservoir_levels_query,
    "reservoir_annual_fill": drought.reservoir_annual_fill_query,
    "reservoir_risk": drought.reservoir_risk_query,
    "station_risk": drought.station_risk_query,
    "station_risk_escalated": drought.station_risk_escalated_query,
    "percentile_scale": drought.percentile_scale_query,
    "station_dry_scales": drought.station_dry_scales_query,
    "escalation_impact": drought.escalation_impact_query,
    "assign_zone": drought.assign_zone_query,
    "haversine_km": drought.haversine_km_query,
    "reservoir_points": drought.reservoir_points_query,
    "reservoir_stress": drought.reservoir_stress_query,
    "unmatched_towns": drought.unmatched_towns_query,
    "reservoir_reach": drought.reservoir_reach_query,
    "reservoir_risk_by_basin": drought.reservoir_risk_by_basin_query,
    "reservoir_fill_anomaly": drought.reservoir_fill_anomaly_query,
    "station_coverage": drought.station_coverage_query,
    "limit_breach_episodes": quality.limit_breach_episodes_query,
    "blend_stations": drought.blend_stations_query,
    "drought_job": drought.drought_job_query,
    "drought_job_escalated": drought.drought_job_escalated_query,
    "read_quality_register": quality.read_quality_register_query,
    "grade_readings": quality.grade_readings_query,
    "summarize_samples": quality.summarize_samples_query,
    "municipal_quality": quality.municipal_quality_query,
    "non_potability_score": quality.non_potability_score_query,
    "quality_job": quality.quality_job_query,
    "parameter_failure_rates": quality.parameter_failure_rates_query,
    "quality_register_ingest": quality.quality_register_ingest_query,
    "register_validation_report": quality.register_validation_report_query,
    "quality_by_municipality_key": quality.quality_by_municipality_key_query,
    "unmatched_register_cities": quality.unmatched_register_cities_query,
    "namesake_quality_split": quality.namesake_quality_split_query,
    "quality_by_network": quality.quality_by_network_query,
    "regional_composite": ranking.regional_composite_query,
    "minmax_scale": ranking.minmax_scale_query,
    "dedupe_first": ranking.dedupe_first_query,
    "join_grains": ranking.join_grains_query,
    "impute_median": ranking.impute_median_query,
    "weighted_score": ranking.weighted_score_query,
    "ranking_job": ranking.ranking_job_query,
    "top_sections": ranking.top_sections_query,
    "top_sections_by_region": ranking.top_sections_by_region_query,
    "ranking_summary": audit.ranking_summary_query,
    "driver_contribution": audit.driver_contribution_query,
    "driver_profile": audit.driver_profile_query,
    "scoring_fixes": audit.scoring_fixes_query,
    "weight_tolerance": audit.weight_tolerance_query,
    "driver_variance_share": audit.driver_variance_share_query,
    "driver_histogram": audit.driver_histogram_query,
    "percentile_rank": audit.percentile_rank_query,
    "regional_representation": audit.regional_representation_query,
    "regional_head_start": audit.regional_head_start_query,
    "top_concentration": audit.top_concentration_query,
    "join_coverage": audit.join_coverage_query,
    "pending_names": lookup.pending_names_query,
    "resolve_names": lookup.resolve_names_query,
    "resolve_towns": lookup.resolve_towns_query,
    "extend_cache": lookup.extend_cache_query,
    "geocode_job": lookup.geocode_job_query,
}
SQL = {**DROUGHT_SQL, **QUALITY_SQL, **RANKING_SQL}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, duck, sf001):
    actual = spark_rows(CASES[name](spark, sf001))
    expected = duck_rows(duck, SQL[name])
    assert_same_rows(actual, expected)

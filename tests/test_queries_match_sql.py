"""Every job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from pinpoint.plans import poi_jobs as P
from pinpoint.plans import request_jobs as R
from pinpoint.plans import site_jobs as S
from pinpoint.plans import task_jobs as T
from pinpoint.plans import visit_jobs as V
from tests.compare import assert_same_rows, duck

CASES = {
    "clean_requests": (P.clean_requests, P.CLEAN_REQUESTS_SQL),
    "dedup_by_key": (P.dedup_by_key, P.DEDUP_BY_KEY_SQL),
    "drop_suspicious": (P.drop_suspicious, P.DROP_SUSPICIOUS_SQL),
    "cleaning_audit": (P.cleaning_audit, P.CLEANING_AUDIT_SQL),
    "ingest_poi_list": (P.ingest_poi_list, P.INGEST_POI_LIST_SQL),
    "label_requests": (P.label_requests, P.LABEL_REQUESTS_SQL),
    "nearest_poi_float32": (P.nearest_poi_float32, P.NEAREST_POI_FLOAT32_SQL),
    "k_nearest_pois": (P.k_nearest_pois, P.K_NEAREST_POIS_SQL),
    "pois_within_radius": (P.pois_within_radius, P.POIS_WITHIN_RADIUS_SQL),
    "poi_nearest_neighbor": (P.poi_nearest_neighbor, P.POI_NEAREST_NEIGHBOR_SQL),
    "colocated_pois": (P.colocated_pois, P.COLOCATED_POIS_SQL),
    "unassigned_pois": (P.unassigned_pois, P.UNASSIGNED_POIS_SQL),
    "poi_profile": (P.poi_profile, P.POI_PROFILE_SQL),
    "farthest_requests": (P.farthest_requests, P.FARTHEST_REQUESTS_SQL),
    "popularity_linear": (P.popularity_linear, P.POPULARITY_LINEAR_SQL),
    "popularity_log": (P.popularity_log, P.POPULARITY_LOG_SQL),
    "popularity_report": (P.popularity_report, P.POPULARITY_REPORT_SQL),
    "popularity_robust": (P.popularity_robust, P.POPULARITY_ROBUST_SQL),
    "top_pois_by_density": (P.top_pois_by_density, P.TOP_POIS_BY_DENSITY_SQL),
    "popularity_by_category": (P.popularity_by_category, P.POPULARITY_BY_CATEGORY_SQL),
    "poi_profile_daily": (P.poi_profile_daily, P.POI_PROFILE_DAILY_SQL),
    "poi_daily_scores": (P.poi_daily_scores, P.POI_DAILY_SCORES_SQL),
    "scaled_daily_by_period_model": (P.scaled_daily_by_period_model, P.SCALED_DAILY_BY_PERIOD_MODEL_SQL),
    "distance_outliers": (P.distance_outliers, P.DISTANCE_OUTLIERS_SQL),
    "poi_profile_trimmed": (P.poi_profile_trimmed, P.POI_PROFILE_TRIMMED_SQL),
    "poi_distance_percentiles": (P.poi_distance_percentiles, P.POI_DISTANCE_PERCENTILES_SQL),
    "devices_per_poi": (P.devices_per_poi, P.DEVICES_PER_POI_SQL),
    "device_home_poi": (P.device_home_poi, P.DEVICE_HOME_POI_SQL),
    "poi_hourly_requests": (P.poi_hourly_requests, P.POI_HOURLY_REQUESTS_SQL),
    "poi_catchment_share": (P.poi_catchment_share, P.POI_CATCHMENT_SHARE_SQL),
    "poi_report_run": (P.poi_report_run, P.POPULARITY_REPORT_SQL),
    "top_devices": (R.top_devices, R.TOP_DEVICES_SQL),
    "device_request_gaps": (R.device_request_gaps, R.DEVICE_REQUEST_GAPS_SQL),
    "device_travel_speed": (R.device_travel_speed, R.DEVICE_TRAVEL_SPEED_SQL),
    "device_sessions": (R.device_sessions, R.DEVICE_SESSIONS_SQL),
    "repeated_places": (R.repeated_places, R.REPEATED_PLACES_SQL),
    "request_quality_report": (R.request_quality_report, R.REQUEST_QUALITY_REPORT_SQL),
    "city_spellings": (R.city_spellings, R.CITY_SPELLINGS_SQL),
    "city_request_rollup": (R.city_request_rollup, R.CITY_REQUEST_ROLLUP_SQL),
    "request_grid_density": (R.request_grid_density, R.REQUEST_GRID_DENSITY_SQL),
    "clean_task_edges": (T.clean_task_edges, T.CLEAN_TASK_EDGES_SQL),
    "task_successors": (T.task_successors, T.TASK_SUCCESSORS_SQL),
    "task_ancestors": (T.task_ancestors, T.TASK_ANCESTORS_SQL),
    "task_descendants": (T.task_descendants, T.TASK_DESCENDANTS_SQL),
    "task_levels": (T.task_levels, T.TASK_LEVELS_SQL),
    "task_longest_chain": (T.task_longest_chain, T.TASK_LONGEST_CHAIN_SQL),
    "task_graph_components": (T.task_graph_components, T.TASK_GRAPH_COMPONENTS_SQL),
    "redundant_dependencies": (T.redundant_dependencies, T.REDUNDANT_DEPENDENCIES_SQL),
    "task_paths": (T.task_paths, T.TASK_PATHS_SQL),
    "task_dead_ends": (T.task_dead_ends, T.TASK_DEAD_ENDS_SQL),
    "task_reachability": (T.task_reachability, T.TASK_REACHABILITY_SQL),
    "task_prerequisites": (T.task_prerequisites, T.TASK_PREREQUISITES_SQL),
    "question_run_cost": (T.question_run_cost, T.QUESTION_RUN_COST_SQL),
    "question_validation": (T.question_validation, T.QUESTION_VALIDATION_SQL),
    "task_slack": (T.task_slack, T.TASK_SLACK_SQL),
    "sender_quality_by_app": (R.sender_quality_by_app, R.SENDER_QUALITY_BY_APP_SQL),
    "poi_coverage_gaps": (S.poi_coverage_gaps, S.POI_COVERAGE_GAPS_SQL),
    "poi_dwell_time": (V.poi_dwell_time, V.POI_DWELL_TIME_SQL),
    "poi_visitor_retention": (V.poi_visitor_retention, V.POI_VISITOR_RETENTION_SQL),
    "poi_weekend_test": (V.poi_weekend_test, V.POI_WEEKEND_TEST_SQL),
    "anonymous_heatmap": (V.anonymous_heatmap, V.ANONYMOUS_HEATMAP_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    source = f"{data_root}/{scale}"
    df = job(spark, source)
    expected = duck(source).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{scale}")

"""Every query with a plain-SQL statement returns what the SQL states, on the smallest data set."""

from __future__ import annotations

import pytest

import sql_compare
from jamcurve.plans import blocks, dashboard, indicators, jobs, live, maps, profiles, quality, plain_sql, rollout, streams

CASES = {
    "congestion_profile": (profiles.congestion_profile, plain_sql.CONGESTION_PROFILE_SQL),
    "street_bucket_sum": (profiles.street_bucket_sum, plain_sql.STREET_BUCKET_SUM_SQL),
    "street_slot_mean": (profiles.street_slot_mean, plain_sql.STREET_SLOT_MEAN_SQL),
    "profile_street": (profiles.profile_street, plain_sql.PROFILE_STREET_SQL),
    "profile_daytype": (profiles.profile_daytype, plain_sql.PROFILE_DAYTYPE_SQL),
    "profile_by_dow": (profiles.profile_by_dow, plain_sql.PROFILE_BY_DOW_SQL),
    "profile_category": (profiles.profile_category, plain_sql.PROFILE_CATEGORY_SQL),
    "profile_cube": (profiles.profile_cube, plain_sql.PROFILE_CUBE_SQL),
    "peak_bands": (profiles.peak_bands, plain_sql.PEAK_BANDS_SQL),
    "category_share": (profiles.category_share, plain_sql.CATEGORY_SHARE_SQL),
    "weekday_weekend_compare": (profiles.weekday_weekend_compare, plain_sql.WEEKDAY_WEEKEND_COMPARE_SQL),
    "top_streets_peak": (profiles.top_streets_peak, plain_sql.TOP_STREETS_PEAK_SQL),
    "profile_all_days": (profiles.profile_all_days, plain_sql.PROFILE_ALL_DAYS_SQL),
    "daily_peak": (profiles.daily_peak, plain_sql.DAILY_PEAK_SQL),
    "slot_km_quantiles": (profiles.slot_km_quantiles, plain_sql.SLOT_KM_QUANTILES_SQL),
    "base_30min": (profiles.base_30min, plain_sql.BASE_30MIN_SQL),
    "base_5min": (profiles.base_5min, plain_sql.BASE_5MIN_SQL),
    "scan_jams": (blocks.scan_jams, plain_sql.SCAN_JAMS_SQL),
    "street_alias_map": (blocks.street_alias_map, plain_sql.STREET_ALIAS_MAP_SQL),
    "known_streets": (blocks.known_streets, plain_sql.KNOWN_STREETS_SQL),
    "local_time": (blocks.local_time, plain_sql.LOCAL_TIME_SQL),
    "round_bucket": (blocks.round_bucket, plain_sql.ROUND_BUCKET_SQL),
    "day_type": (blocks.day_type, plain_sql.DAY_TYPE_SQL),
    "map_streets": (blocks.map_streets, plain_sql.MAP_STREETS_SQL),
    "dedup_jams": (blocks.dedup_jams, plain_sql.DEDUP_JAMS_SQL),
    "period_indicator": (indicators.period_indicator, plain_sql.PERIOD_INDICATOR_SQL),
    "street_period_indicator": (indicators.street_period_indicator, plain_sql.STREET_PERIOD_INDICATOR_SQL),
    "baseline_build": (indicators.baseline_build, plain_sql.BASELINE_BUILD_SQL),
    "baseline_by_daytype": (indicators.baseline_by_daytype, plain_sql.BASELINE_BY_DAYTYPE_SQL),
    "scan_baseline": (indicators.scan_baseline, plain_sql.SCAN_BASELINE_SQL),
    "baseline_drift": (indicators.baseline_drift, plain_sql.BASELINE_DRIFT_SQL),
    "curve_corr": (indicators.curve_corr, plain_sql.CURVE_CORR_SQL),
    "daily_curve_corr": (indicators.daily_curve_corr, plain_sql.DAILY_CURVE_CORR_SQL),
    "curve_calibration": (indicators.curve_calibration, plain_sql.CURVE_CALIBRATION_SQL),
    "region_center": (quality.region_center, plain_sql.REGION_CENTER_SQL),
    "street_option_list": (quality.street_option_list, plain_sql.STREET_OPTION_LIST_SQL),
    "street_options_coverage": (quality.street_options_coverage, plain_sql.STREET_OPTIONS_COVERAGE_SQL),
    "alias_fanout_check": (quality.alias_fanout_check, plain_sql.ALIAS_FANOUT_CHECK_SQL),
    "unknown_streets": (quality.unknown_streets, plain_sql.UNKNOWN_STREETS_SQL),
    "late_partition_rows": (quality.late_partition_rows, plain_sql.LATE_PARTITION_ROWS_SQL),
    "geometry_quarantine": (quality.geometry_quarantine, plain_sql.GEOMETRY_QUARANTINE_SQL),
    "duplicate_observation_report": (quality.duplicate_observation_report,
                                     plain_sql.DUPLICATE_OBSERVATION_REPORT_SQL),
    "jam_quality_report": (quality.jam_quality_report, plain_sql.JAM_QUALITY_REPORT_SQL),
    "map_segments": (maps.map_segments, plain_sql.MAP_SEGMENTS_SQL),
    "map_points": (maps.map_points, plain_sql.MAP_POINTS_SQL),
    "map_center": (maps.map_center, plain_sql.MAP_CENTER_SQL),
    "map_polyline_export": (maps.map_polyline_export, plain_sql.MAP_POLYLINE_EXPORT_SQL),
    "zone_tag": (maps.zone_tag, plain_sql.ZONE_TAG_SQL),
    "zone_profile": (maps.zone_profile, plain_sql.ZONE_PROFILE_SQL),
    "segment_persistence": (profiles.segment_persistence, plain_sql.SEGMENT_PERSISTENCE_SQL),
    "street_week_trend": (profiles.street_week_trend, plain_sql.STREET_WEEK_TREND_SQL),
    "live_vs_history_day": (live.live_vs_history_day, plain_sql.LIVE_VS_HISTORY_DAY_SQL),
    "feed_quarantine": (live.feed_quarantine, plain_sql.FEED_QUARANTINE_SQL),
    "union_zones": (live.union_zones, plain_sql.UNION_ZONES_SQL),
    "stream_zone_overlap": (live.stream_zone_overlap, plain_sql.STREAM_ZONE_OVERLAP_SQL),
    "live_map_snapshot": (live.live_map_snapshot, plain_sql.LIVE_MAP_SNAPSHOT_SQL),
    "live_map_45": (live.live_map_45, plain_sql.LIVE_MAP_45_SQL),
    "feed_to_jams": (live.feed_to_jams, plain_sql.FEED_TO_JAMS_SQL),
    "live_profile": (live.live_profile, plain_sql.LIVE_PROFILE_SQL),
    "live_vs_baseline": (live.live_vs_baseline, plain_sql.LIVE_VS_BASELINE_SQL),
    "live_indicator": (live.live_indicator, plain_sql.LIVE_INDICATOR_SQL),
    "live_category_view": (live.live_category_view, plain_sql.LIVE_CATEGORY_VIEW_SQL),
    "stream_feed": (streams.stream_feed, plain_sql.STREAM_FEED_SQL),
    "stream_dedup": (streams.stream_dedup, plain_sql.STREAM_DEDUP_SQL),
    "stream_5min": (streams.stream_5min, plain_sql.STREAM_5MIN_SQL),
    "stream_on_time_5min": (streams.stream_on_time_5min, plain_sql.STREAM_ON_TIME_5MIN_SQL),
    "stream_street_latest": (streams.stream_street_latest, plain_sql.STREAM_STREET_LATEST_SQL),
    "live_feed_recorder": (streams.live_feed_recorder, plain_sql.LIVE_FEED_RECORDER_SQL),
    "historical_base_load": (jobs.historical_base_load, plain_sql.HISTORICAL_BASE_LOAD_SQL),
    "base_incremental_refresh": (jobs.base_incremental_refresh, plain_sql.BASE_30MIN_SQL),
    "observed_curve_upsert": (jobs.observed_curve_upsert, plain_sql.OBSERVED_CURVE_UPSERT_SQL),
    "corridor_profile": (profiles.corridor_profile, plain_sql.CORRIDOR_PROFILE_SQL),
    "jam_duration": (profiles.jam_duration, plain_sql.JAM_DURATION_SQL),
    "alias_repair": (rollout.alias_repair, plain_sql.ALIAS_REPAIR_SQL),
    "city_rollout": (rollout.city_rollout, plain_sql.CITY_ROLLOUT_SQL),
    "dashboard_publish": (dashboard.dashboard_publish, plain_sql.DASHBOARD_PUBLISH_SQL),
    "live_dashboard": (dashboard.live_dashboard, plain_sql.LIVE_DASHBOARD_SQL),
    "street_alerts": (streams.street_alerts, plain_sql.STREET_ALERTS_SQL),
    "feed_gaps": (live.feed_gaps, plain_sql.FEED_GAPS_SQL),
    "alias_draft": (rollout.alias_draft, plain_sql.ALIAS_DRAFT_SQL),
    "history_rollover": (jobs.history_rollover, plain_sql.HISTORY_ROLLOVER_SQL),
    "scan_base": (jobs.scan_base, plain_sql.BASE_30MIN_SQL),
}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def con(small):
    return sql_compare.duck(small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_plain_sql(spark, small, con, name):
    fn, sql = CASES[name]
    assert sql_compare.mismatch(fn(spark, small), con, sql) is None

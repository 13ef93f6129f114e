"""Every job that has reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from kegline.plans import history_reports as hr, layers, record_reports as rr, response_reports as rs, snapshot_reports as sr
from tests.conftest import assert_same_bag

CASES = [
    (sr.counts_by_state, sr.COUNTS_BY_STATE_SQL),
    (sr.top_cities_per_country, sr.TOP_CITIES_PER_COUNTRY_SQL),
    (sr.type_share_by_country, sr.TYPE_SHARE_BY_COUNTRY_SQL),
    (sr.country_rank, sr.COUNTRY_RANK_SQL),
    (sr.state_type_pivot, sr.STATE_TYPE_PIVOT_SQL),
    (sr.country_centroids, sr.COUNTRY_CENTROIDS_SQL),
    (sr.geo_grid_density, sr.GEO_GRID_DENSITY_SQL),
    (sr.chain_domains, sr.CHAIN_DOMAINS_SQL),
    (rr.type_country_rollup, rr.TYPE_COUNTRY_ROLLUP_SQL),
    (rr.distinct_breweries_per_country, rr.DISTINCT_BREWERIES_PER_COUNTRY_SQL),
    (rr.normalize_country, rr.NORMALIZE_COUNTRY_SQL),
    (rr.normalize_brewery_type, rr.NORMALIZE_BREWERY_TYPE_SQL),
    (rr.phone_digits, rr.PHONE_DIGITS_SQL),
    (rr.coordinate_quality_by_country, rr.COORDINATE_QUALITY_BY_COUNTRY_SQL),
    (rr.deprecated_field_mismatch, rr.DEPRECATED_FIELD_MISMATCH_SQL),
    (rr.duplicate_ids_in_crawl, rr.DUPLICATE_IDS_IN_CRAWL_SQL),
    (rr.dedup_crawl_records, rr.DEDUP_CRAWL_RECORDS_SQL),
    (layers.silver_country_slice, layers.SILVER_COUNTRY_SLICE_SQL),
    (layers.bronze_to_silver, layers.BRONZE_TO_SILVER_SQL),
    (layers.silver_to_gold, layers.SILVER_TO_GOLD_SQL),
    (layers.gold_per_crawl, layers.GOLD_PER_CRAWL_SQL),
    (layers.bronze_json_round_trip, layers.BRONZE_JSON_ROUND_TRIP_SQL),
    (layers.silver_compaction, layers.SILVER_COMPACTION_SQL),
    (hr.brewery_lifecycle, hr.BREWERY_LIFECYCLE_SQL),
    (hr.new_breweries_by_month, hr.NEW_BREWERIES_BY_MONTH_SQL),
    (hr.record_count_anomalies, hr.RECORD_COUNT_ANOMALIES_SQL),
    (hr.latest_brewery_state, hr.LATEST_BREWERY_STATE_SQL),
    (rs.effective_responses, rs.EFFECTIVE_RESPONSES_SQL),
    (rs.page_gap_check, rs.PAGE_GAP_CHECK_SQL),
    (rs.response_latency_percentiles, rs.RESPONSE_LATENCY_PERCENTILES_SQL),
    (rs.late_response_report, rs.LATE_RESPONSE_REPORT_SQL),
    (rs.crawl_sessions, rs.CRAWL_SESSIONS_SQL),
    (hr.monthly_gold_trend, hr.MONTHLY_GOLD_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_bag(job(spark, data_dir), sql, data_dir)


def test_upsert_merge_matches_sql(spark, data_dir):
    from kegline.plans import merges

    assert_same_bag(merges.silver_upsert_merge(spark, data_dir), merges.SILVER_UPSERT_MERGE_SQL, data_dir)


def test_history_matches_sql(spark, data_dir):
    from kegline.plans import merges

    assert_same_bag(merges.brewery_history_scd2(spark, data_dir), merges.BREWERY_HISTORY_SCD2_SQL, data_dir)

"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from lakeline.plans import app_feed, audits, business, fields, medallion, monitoring, sql_route, training, upserts
from tests.oracle import assert_same

CASES = {
    "typed_projection": (fields.typed_projection, fields.TYPED_PROJECTION_SQL),
    "parse_long": (fields.parse_long, fields.PARSE_LONG_SQL),
    "parse_decimal": (fields.parse_decimal, fields.PARSE_DECIMAL_SQL),
    "parse_date": (fields.parse_date, fields.PARSE_DATE_SQL),
    "normalize_code": (fields.normalize_code, fields.NORMALIZE_CODE_SQL),
    "require_typed": (fields.require_typed, fields.REQUIRE_TYPED_SQL),
    "require_raw": (fields.require_raw, fields.REQUIRE_RAW_SQL),
    "silver_rejected_rows": (fields.silver_rejected_rows, fields.SILVER_REJECTED_ROWS_SQL),
    "bronze_append": (medallion.bronze_append, medallion.BRONZE_APPEND_SQL),
    "schema_evolution_append": (medallion.schema_evolution_append, medallion.SCHEMA_EVOLUTION_APPEND_SQL),
    "lineage_stamp": (medallion.lineage_stamp, medallion.LINEAGE_STAMP_SQL),
    "raw_source": (medallion.raw_source, medallion.RAW_SOURCE_SQL),
    "silver_rebuild": (medallion.silver_rebuild, medallion.SILVER_REBUILD_SQL),
    "gold_daily_metrics": (medallion.gold_daily_metrics, medallion.GOLD_DAILY_METRICS_SQL),
    "table_overwrite": (medallion.table_overwrite, medallion.TABLE_OVERWRITE_SQL),
    "gold_dimension": (medallion.gold_dimension, medallion.GOLD_DIMENSION_SQL),
    "gold_region_report": (medallion.gold_region_report, medallion.GOLD_REGION_REPORT_SQL),
    "silver_preview": (medallion.silver_preview, medallion.SILVER_PREVIEW_SQL),
    "silver_merge_sql": (sql_route.silver_merge_sql, sql_route.SILVER_MERGE_SQL_SQL),
    "keep_latest_raw": (sql_route.keep_latest_raw, sql_route.KEEP_LATEST_RAW_SQL),
    "sql_route_refresh": (sql_route.sql_route_refresh, sql_route.SQL_ROUTE_REFRESH_SQL),
    "silver_route_diff": (sql_route.silver_route_diff, sql_route.SILVER_ROUTE_DIFF_SQL),
    "silver_upsert": (upserts.silver_upsert, upserts.SILVER_UPSERT_SQL),
    "incremental_refresh": (upserts.incremental_refresh, upserts.INCREMENTAL_REFRESH_SQL),
    "silver_incremental": (upserts.silver_incremental, upserts.SILVER_INCREMENTAL_SQL),
    "gold_partition_refresh": (upserts.gold_partition_refresh, upserts.GOLD_PARTITION_REFRESH_SQL),
    "upsert_conflict_check": (upserts.upsert_conflict_check, upserts.UPSERT_CONFLICT_CHECK_SQL),
    "snapshot_compare": (upserts.snapshot_compare, upserts.SNAPSHOT_COMPARE_SQL),
    "silver_history": (upserts.silver_history, upserts.SILVER_HISTORY_SQL),
    "tie_conflicts": (upserts.tie_conflicts, upserts.TIE_CONFLICTS_SQL),
    "redelivery_changes": (upserts.redelivery_changes, upserts.REDELIVERY_CHANGES_SQL),
    "gold_restatement": (upserts.gold_restatement, upserts.GOLD_RESTATEMENT_SQL),
    "landing_volume_by_source": (monitoring.landing_volume_by_source, monitoring.LANDING_VOLUME_BY_SOURCE_SQL),
    "landing_reconcile": (monitoring.landing_reconcile, monitoring.LANDING_RECONCILE_SQL),
    "source_scorecard": (monitoring.source_scorecard, monitoring.SOURCE_SCORECARD_SQL),
    "region_spellings": (monitoring.region_spellings, monitoring.REGION_SPELLINGS_SQL),
    "feed_arrival_gaps": (monitoring.feed_arrival_gaps, monitoring.FEED_ARRIVAL_GAPS_SQL),
    "bronze_duplicate_profile": (monitoring.bronze_duplicate_profile, monitoring.BRONZE_DUPLICATE_PROFILE_SQL),
    "late_arrivals": (monitoring.late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    "channel_mix": (monitoring.channel_mix, monitoring.CHANNEL_MIX_SQL),
    "manifest_quarantine": (monitoring.manifest_quarantine, monitoring.MANIFEST_QUARANTINE_SQL),
    "quality_expectations": (monitoring.quality_expectations, monitoring.QUALITY_EXPECTATIONS_SQL),
    "refund_report": (business.refund_report, business.REFUND_REPORT_SQL),
    "region_month_top": (business.region_month_top, business.REGION_MONTH_TOP_SQL),
    "region_running_totals": (business.region_running_totals, business.REGION_RUNNING_TOTALS_SQL),
    "unknown_regions": (business.unknown_regions, business.UNKNOWN_REGIONS_SQL),
    "silver_enrich": (business.silver_enrich, business.SILVER_ENRICH_SQL),
    "payload_layout_profile": (app_feed.payload_layout_profile, app_feed.PAYLOAD_LAYOUT_PROFILE_SQL),
    "app_currency_check": (app_feed.app_currency_check, app_feed.APP_CURRENCY_CHECK_SQL),
    "app_tag_counts": (app_feed.app_tag_counts, app_feed.APP_TAG_COUNTS_SQL),
    "app_hourly_counts": (app_feed.app_hourly_counts, app_feed.APP_HOURLY_COUNTS_SQL),
    "gold_weekly_region_metrics": (audits.gold_weekly_region_metrics, audits.GOLD_WEEKLY_REGION_METRICS_SQL),
    "gold_vintages": (audits.gold_vintages, audits.GOLD_VINTAGES_SQL),
    "silver_region_moves": (audits.silver_region_moves, audits.SILVER_REGION_MOVES_SQL),
    "landing_checksum_duplicates": (audits.landing_checksum_duplicates, audits.LANDING_CHECKSUM_DUPLICATES_SQL),
    "feed_freshness": (audits.feed_freshness, audits.FEED_FRESHNESS_SQL),
    "complete_rows": (training.complete_rows, training.COMPLETE_ROWS_SQL),
    "category_codes": (training.category_codes, training.CATEGORY_CODES_SQL),
    "feature_matrix": (training.feature_matrix, training.FEATURE_MATRIX_SQL),
    "r2_by_split": (training.r2_by_split, training.R2_BY_SPLIT_SQL),
}

ORDERED = {"gold_sorted", "silver_preview"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, medium, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium), medium, sql, ordered=name in ORDERED)


def test_gold_sorted_order(spark, medium):
    assert_same(medallion.gold_sorted(spark, medium), medium, medallion.GOLD_SORTED_SQL, ordered=True)

"""Each query with a reference SQL statement returns exactly that statement's rows.

Checked on the smallest scale and on the copy of the tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from eventide.plans import (
    accounts, ads, archive, attribution, catalog, engagement, event_rollup, feed, orders, retention, sessions, tables,
)
from oracle import assert_same_rows

CASES = [
    (retention.retention_7d, retention.RETENTION_7D_SQL),
    (retention.retention_7d_after_expiry, retention.RETENTION_7D_AFTER_EXPIRY_SQL),
    (retention.user_retention_flags_report, retention.USER_RETENTION_FLAGS_SQL),
    (retention.retention_by_cohort_day, retention.RETENTION_BY_COHORT_DAY_SQL),
    (event_rollup.daily_event_rollup, event_rollup.DAILY_EVENT_ROLLUP_SQL),
    (event_rollup.event_rollup_job, event_rollup.EVENT_ROLLUP_JOB_SQL),
    (event_rollup.rollup_compaction, event_rollup.DAILY_EVENT_ROLLUP_SQL),
    (event_rollup.expire_raw_events, event_rollup.EXPIRE_RAW_EVENTS_SQL),
    (event_rollup.expire_daily_rollup, event_rollup.EXPIRE_DAILY_ROLLUP_SQL),
    (event_rollup.event_unique_users_range, event_rollup.EVENT_UNIQUE_USERS_RANGE_SQL),
    (event_rollup.conform_point_events_report, event_rollup.CONFORM_POINT_EVENTS_SQL),
    (event_rollup.cluster_point_events, event_rollup.CLUSTER_POINT_EVENTS_SQL),
    (event_rollup.late_event_restatement, event_rollup.LATE_EVENT_RESTATEMENT_SQL),
    (engagement.event_funnel, engagement.EVENT_FUNNEL_SQL),
    (engagement.retention_curve, engagement.RETENTION_CURVE_SQL),
    (engagement.user_activity_job, engagement.USER_ACTIVITY_SQL),
    (archive.reinstate_archived_job, archive.REINSTATE_ARCHIVED_SQL),
    (ads.ad_events_monthly_store, ads.AD_EVENTS_MONTHLY_STORE_SQL),
    (ads.ad_daily_stats, ads.AD_DAILY_STATS_SQL),
    (ads.ad_monthly_unique_users, ads.AD_MONTHLY_UNIQUE_USERS_SQL),
    (ads.ad_platform_daily_stats, ads.AD_PLATFORM_DAILY_STATS_SQL),
    (ads.ad_stats_compaction, ads.AD_DAILY_STATS_SQL),
    (sessions.conform_web_sessions_report, sessions.CONFORM_WEB_SESSIONS_SQL),
    (sessions.session_duration_stats, sessions.SESSION_DURATION_STATS_SQL),
    (sessions.session_page_stats, sessions.SESSION_PAGE_STATS_SQL),
    (sessions.page_transitions, sessions.PAGE_TRANSITIONS_SQL),
    (attribution.ad_order_attribution, attribution.AD_ORDER_ATTRIBUTION_SQL),
    (sessions.session_stats_compaction, sessions.SESSION_DURATION_STATS_SQL),
    (sessions.cluster_web_sessions, sessions.CLUSTER_WEB_SESSIONS_SQL),
    (orders.conform_order_versions_report, orders.CONFORM_ORDER_VERSIONS_SQL),
    (orders.latest_order_versions_report, orders.LATEST_ORDER_VERSIONS_SQL),
    (orders.order_status_summary, orders.ORDER_STATUS_SUMMARY_SQL),
    (orders.order_status_history, orders.ORDER_STATUS_HISTORY_SQL),
    (orders.order_outcome_job, orders.ORDER_OUTCOME_JOB_SQL),
    (archive.archive_dormant_users, archive.ARCHIVE_DORMANT_USERS_SQL),
    (archive.archive_report, archive.ARCHIVE_REPORT_SQL),
    (archive.ledger_key_violations, archive.LEDGER_KEY_VIOLATIONS_SQL),
    (accounts.audit_user_updates, accounts.AUDIT_USER_UPDATES_SQL),
    (accounts.changed_updates, accounts.CHANGED_UPDATES_SQL),
    (accounts.change_feed_key_violations, accounts.CHANGE_FEED_KEY_VIOLATIONS_SQL),
    (accounts.audit_activity_by_actor, accounts.AUDIT_ACTIVITY_BY_ACTOR_SQL),
    (tables.table_roundtrip, tables.TABLE_ROUNDTRIP_SQL),
    (catalog.top_rated_wines, catalog.TOP_RATED_WINES_SQL),
    (catalog.product_name_price, catalog.PRODUCT_NAME_PRICE_SQL),
    (catalog.distinct_countries, catalog.DISTINCT_COUNTRIES_SQL),
    (catalog.beer_avg_price_by_country, catalog.BEER_AVG_PRICE_BY_COUNTRY_SQL),
    (catalog.average_price_by_type, catalog.AVERAGE_PRICE_BY_TYPE_SQL),
    (catalog.find_product_by_name, catalog.FIND_PRODUCT_BY_NAME_SQL),
    (catalog.reprice_product_by_name, catalog.REPRICE_PRODUCT_BY_NAME_SQL),
    (catalog.add_stock_field, catalog.ADD_STOCK_FIELD_SQL),
    (catalog.delete_unavailable, catalog.DELETE_UNAVAILABLE_SQL),
    (catalog.catalog_public_view, catalog.CATALOG_PUBLIC_VIEW_SQL),
    (catalog.products_in_price_band, catalog.PRODUCTS_IN_PRICE_BAND_SQL),
    (catalog.products_by_country_list, catalog.PRODUCTS_BY_COUNTRY_LIST_SQL),
    (catalog.products_logical_filter, catalog.PRODUCTS_LOGICAL_FILTER_SQL),
    (catalog.products_field_exists, catalog.PRODUCTS_FIELD_EXISTS_SQL),
    (catalog.products_name_pattern, catalog.PRODUCTS_NAME_PATTERN_SQL),
    (catalog.catalog_walkthrough, catalog.CATALOG_WALKTHROUGH_SQL),
    (catalog.category_lookup, catalog.CATEGORY_LOOKUP_SQL),
    (catalog.category_key_violations, catalog.CATEGORY_KEY_VIOLATIONS_SQL),
    (catalog.catalog_price_by_category, catalog.CATALOG_PRICE_BY_CATEGORY_SQL),
    (catalog.category_branch_totals, catalog.CATEGORY_BRANCH_TOTALS_SQL),
    (feed.apply_feed_defaults, feed.APPLY_FEED_DEFAULTS_SQL),
    (feed.number_feed_documents, feed.NUMBER_FEED_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_reference_sql(spark, data_root, scale, query, sql):
    tables_dir = f"{data_root}/{scale}"
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


def test_ordered_reports_keep_their_order(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    assert_same_rows(event_rollup.daily_event_rollup(spark, tables_dir), tables_dir,
                     event_rollup.DAILY_EVENT_ROLLUP_SQL, ordered=True)
    got = [r["avg_price"] for r in catalog.beer_avg_price_by_country(spark, tables_dir).collect()]
    present = [v for v in got if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in got[len(present):])

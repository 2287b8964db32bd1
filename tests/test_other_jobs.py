"""Web-server, order, marketing, ad, login and visitor jobs against their reference SQL (sf0.01)."""

import pytest

from panewise.plans import access, access_sql, ads, ads_sql, journeys, journeys_sql, logins, logins_sql
from panewise.plans import marketing, marketing_sql, orders, orders_sql
from tests.conftest import assert_same_rows

CASES = [
    (access, "ingest_access_log", access_sql.INGEST_ACCESS_LOG_SQL),
    (access, "access_log_rejects", access_sql.ACCESS_LOG_REJECTS_SQL),
    (access, "url_window_counts", access_sql.URL_WINDOW_COUNTS_SQL),
    (access, "hot_urls", access_sql.HOT_URLS_SQL),
    (access, "hot_urls_report", access_sql.HOT_URLS_REPORT_SQL),
    (access, "hot_client_ips", access_sql.HOT_CLIENT_IPS_SQL),
    (access, "hourly_url_traffic", access_sql.HOURLY_URL_TRAFFIC_SQL),
    (access, "late_access_rows", access_sql.LATE_ACCESS_ROWS_SQL),
    (orders, "ingest_order_log", orders_sql.INGEST_ORDER_LOG_SQL),
    (orders, "order_log_rejects", orders_sql.ORDER_LOG_REJECTS_SQL),
    (orders, "order_payment_results", orders_sql.ORDER_PAYMENT_RESULTS_SQL),
    (orders, "order_hourly_outcomes", orders_sql.ORDER_HOURLY_OUTCOMES_SQL),
    (orders, "unmatched_payments", orders_sql.UNMATCHED_PAYMENTS_SQL),
    (marketing, "channel_behavior_counts", marketing_sql.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (marketing, "channel_daily_users", marketing_sql.CHANNEL_DAILY_USERS_SQL),
    (ads, "ad_click_cap_status", ads_sql.AD_CLICK_CAP_STATUS_SQL),
    (ads, "ad_clicks_accepted", ads_sql.AD_CLICKS_ACCEPTED_SQL),
    (ads, "ad_blacklist_warnings", ads_sql.AD_BLACKLIST_WARNINGS_SQL),
    (ads, "ad_daily_pair_counts", ads_sql.AD_DAILY_PAIR_COUNTS_SQL),
    (ads, "ad_province_counts", ads_sql.AD_PROVINCE_COUNTS_SQL),
    (ads, "ad_province_daily_counts", ads_sql.AD_PROVINCE_DAILY_COUNTS_SQL),
    (ads, "ad_top_ads_by_province", ads_sql.AD_TOP_ADS_BY_PROVINCE_SQL),
    (logins, "login_fail_pairs", logins_sql.LOGIN_FAIL_PAIRS_SQL),
    (logins, "login_fail_pairs_by_ip", logins_sql.LOGIN_FAIL_PAIRS_BY_IP_SQL),
    (logins, "hourly_login_outcomes", logins_sql.HOURLY_LOGIN_OUTCOMES_SQL),
    (logins, "breached_logins", logins_sql.BREACHED_LOGINS_SQL),
    (marketing, "install_attribution", marketing_sql.INSTALL_ATTRIBUTION_SQL),
    (journeys, "visitor_sessions", journeys_sql.VISITOR_SESSIONS_SQL),
    (journeys, "item_purchase_funnel", journeys_sql.ITEM_PURCHASE_FUNNEL_SQL),
    (journeys, "visitor_retention", journeys_sql.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("module,name,reference", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, module, name, reference):
    df = getattr(module, name)(spark, tables_dir)
    assert assert_same_rows(df, reference, tables_dir) > 0

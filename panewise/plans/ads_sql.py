"""Reference SQL (DuckDB) for the ad-click jobs, used by the tests."""

from panewise.plans.sql_parts import bound, epoch_index, sliding_sql

_STATUS = """positioned AS (
    SELECT *, CAST(ts AS DATE) AS day,
      row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE) ORDER BY ts, seq) AS position,
      count(*) OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)) AS clicks
    FROM ad_click_events),
  accepted AS (SELECT seq, user_id, ad_id, province, city, ts FROM positioned WHERE position <= 100)"""

AD_CLICK_CAP_STATUS_SQL = f"""WITH {_STATUS}
SELECT seq, user_id, ad_id, day, position,
  CASE WHEN position <= 100 THEN 'accepted' WHEN position = 101 THEN 'warned' ELSE 'dropped' END AS status
FROM positioned"""

AD_CLICKS_ACCEPTED_SQL = f"WITH {_STATUS} SELECT * FROM accepted"

AD_BLACKLIST_WARNINGS_SQL = f"""WITH {_STATUS}
SELECT user_id, ad_id, day, ts AS warned_at, seq AS warned_seq, clicks FROM positioned WHERE position = 101"""

AD_DAILY_PAIR_COUNTS_SQL = """SELECT user_id, ad_id, CAST(ts AS DATE) AS day, count(*) AS clicks,
  least(count(*), 100) AS accepted, count(*) > 100 AS capped
FROM ad_click_events GROUP BY ALL"""

AD_PROVINCE_COUNTS_SQL = f"""WITH {_STATUS}, {sliding_sql('accepted', 'province', 'clicks', 3600, 5)}
SELECT {bound('w', 5)} AS window_start, {bound('w', 5, 3600)} AS window_end, province, clicks FROM sc"""

AD_PROVINCE_DAILY_COUNTS_SQL = f"""WITH {_STATUS}
SELECT CAST(ts AS DATE) AS day, province, count(*) AS clicks, count(DISTINCT user_id) AS users,
  count(DISTINCT ad_id) AS ads
FROM accepted GROUP BY ALL"""

AD_TOP_ADS_BY_PROVINCE_SQL = f"""WITH {_STATUS},
  h AS (SELECT {epoch_index('ts', 3600)} AS hr, province, ad_id, count(*) AS clicks FROM accepted GROUP BY ALL),
  r AS (SELECT *, row_number() OVER (PARTITION BY hr, province ORDER BY clicks DESC, ad_id) AS rk FROM h)
SELECT {bound('hr', 3600)} AS window_start, province, CAST(rk AS INTEGER) AS rank, ad_id, clicks
FROM r WHERE rk <= 3"""

"""Reference SQL (DuckDB) for the visit, funnel and retention jobs, used by the tests."""

from panewise.plans.sql_parts import BEHAVIOR_PARSED_SQL

VISITOR_SESSIONS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  g AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS starts
    FROM b_records WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
  v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE behavior = 'pv') AS page_views, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit"""

ITEM_PURCHASE_FUNNEL_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  v AS (SELECT user_id, item_id, min((ts, seq)) AS t FROM b_records WHERE behavior = 'pv' GROUP BY ALL),
  c AS (SELECT b.user_id, b.item_id, min((b.ts, b.seq)) AS t FROM b_records b JOIN v USING (user_id, item_id)
    WHERE b.behavior = 'cart' AND (b.ts, b.seq) > v.t GROUP BY ALL),
  p AS (SELECT DISTINCT b.user_id, b.item_id FROM b_records b JOIN c USING (user_id, item_id)
    WHERE b.behavior = 'buy' AND (b.ts, b.seq) > c.t)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY v.item_id"""

VISITOR_RETENTION_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM b_records
    WHERE behavior = 'pv' AND ts >= arrival_ts - INTERVAL 24 HOUR),
  f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
  s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS visitors, cohort_size
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY ALL"""

"""Reference SQL (DuckDB) for the login jobs, used by the tests."""

from panewise.plans.sql_parts import bound, epoch_index

_PAIRS = """WITH o AS (
    SELECT *, lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts, lead(seq) OVER w AS next_seq,
      lead(user_id) OVER w AS next_user
    FROM {source} WINDOW w AS (PARTITION BY {key} ORDER BY ts, seq))
SELECT {cols} FROM o
WHERE event_type = 'fail' AND next_type = 'fail' AND epoch_us(next_ts) - epoch_us(ts) < 2000000"""

LOGIN_FAIL_PAIRS_SQL = _PAIRS.format(
    source="login_events", key="user_id",
    cols="user_id, ts AS first_ts, seq AS first_seq, next_ts AS last_ts, next_seq AS last_seq")

LOGIN_FAIL_PAIRS_BY_IP_SQL = _PAIRS.format(
    source="(SELECT * FROM login_events WHERE ip IS NOT NULL)", key="ip",
    cols="ip, ts AS first_ts, seq AS first_seq, user_id AS first_user_id, next_ts AS last_ts, "
         "next_seq AS last_seq, next_user AS last_user_id")

HOURLY_LOGIN_OUTCOMES_SQL = f"""SELECT {bound(epoch_index('ts', 3600), 3600)} AS window_start, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT ip) AS ips
FROM login_events GROUP BY ALL"""

BREACHED_LOGINS_SQL = """WITH o AS (
    SELECT *, coalesce(lag(event_type) OVER w = 'fail' AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 2000000, false)
      AS continues
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
  c AS (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS chain FROM o),
  r AS (SELECT *, row_number() OVER w - 1 AS failures, first_value(ts) OVER w AS first_fail_ts
    FROM c WINDOW w AS (PARTITION BY user_id, chain ORDER BY ts, seq))
SELECT seq, user_id, ts, ip, failures, first_fail_ts FROM r WHERE event_type = 'success' AND failures > 2"""

"""Reference SQL (DuckDB) for the marketing jobs, used by the tests."""

from panewise.plans.sql_parts import bound, sliding_sql

CHANNEL_BEHAVIOR_COUNTS_SQL = f"""WITH kept AS (
    SELECT * FROM marketing_events WHERE behavior IS DISTINCT FROM 'uninstall'),
  {sliding_sql('kept', 'channel, behavior', 'events', 3600, 10)}
SELECT {bound('w', 10)} AS window_start, {bound('w', 10, 3600)} AS window_end, channel, behavior, events FROM sc"""

CHANNEL_DAILY_USERS_SQL = """SELECT CAST(ts AS DATE) AS day, channel, count(*) AS events,
  count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE behavior = 'install') AS installs,
  count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls
FROM marketing_events GROUP BY ALL"""

INSTALL_ATTRIBUTION_SQL = """WITH w AS (
    SELECT *, max(CASE WHEN behavior = 'click' THEN (ts, seq) END) OVER (
      PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_click
    FROM marketing_events)
SELECT i.seq, i.user_id, i.ts, i.channel, c.seq AS click_seq, c.ts AS click_ts, c.channel AS click_channel
FROM w i LEFT JOIN marketing_events c ON i.user_id IS NOT NULL AND c.seq = i.last_click[2]
WHERE i.behavior = 'install'"""

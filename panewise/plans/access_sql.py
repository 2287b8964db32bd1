"""Reference SQL (DuckDB) for the web-server log jobs, used by the tests."""

from panewise.plans.sql_parts import ACCESS_PARSED_SQL, bound, epoch_index, sliding_sql

INGEST_ACCESS_LOG_SQL = f"WITH {ACCESS_PARSED_SQL} SELECT * FROM a_records"

ACCESS_LOG_REJECTS_SQL = f"""WITH {ACCESS_PARSED_SQL}
SELECT seq, arrival_ts, line, reason FROM a_parsed WHERE reason IS NOT NULL"""

URL_WINDOW_COUNTS_SQL = f"""WITH {ACCESS_PARSED_SQL}, {sliding_sql('a_records', 'url', 'hits', 600, 5)}
SELECT {bound('w', 5)} AS window_start, {bound('w', 5, 600)} AS window_end, url, hits FROM sc"""

HOT_URLS_SQL = f"""WITH {ACCESS_PARSED_SQL}, {sliding_sql('a_records', 'url', 'hits', 600, 5)},
  r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY hits DESC, url COLLATE "C") AS rk FROM sc)
SELECT {bound('w', 5)} AS window_start, {bound('w', 5, 600)} AS window_end, CAST(rk AS INTEGER) AS rank, url, hits
FROM r WHERE rk <= 3"""

HOT_URLS_REPORT_SQL = f"""WITH hot AS ({HOT_URLS_SQL})
SELECT window_end, 'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
  string_agg('No.' || rank || ': url=' || url || ' hits=' || hits, chr(10) ORDER BY rank) AS report
FROM hot GROUP BY window_end"""

HOT_CLIENT_IPS_SQL = f"""WITH {ACCESS_PARSED_SQL}, {sliding_sql('a_records', 'ip', 'requests', 600, 5)},
  r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY requests DESC, ip COLLATE "C") AS rk FROM sc)
SELECT {bound('w', 5)} AS window_start, {bound('w', 5, 600)} AS window_end, CAST(rk AS INTEGER) AS rank, ip, requests
FROM r WHERE rk <= 3"""

HOURLY_URL_TRAFFIC_SQL = f"""WITH {ACCESS_PARSED_SQL}
SELECT {bound(epoch_index('ts', 3600), 3600)} AS window_start, url, count(*) AS hits, count(DISTINCT ip) AS client_ips
FROM a_records GROUP BY ALL"""

LATE_ACCESS_ROWS_SQL = f"""WITH {ACCESS_PARSED_SQL},
  m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
        FROM a_records),
  c AS (SELECT seq, ts, max_seen_ts,
          (SELECT count(*) FROM range(0, 120) j(j)
           WHERE ({epoch_index('ts', 5)} - j) * 5000000 + 600000000 + 61000000 <= epoch_us(max_seen_ts)) AS closed
        FROM m WHERE max_seen_ts IS NOT NULL)
SELECT seq, ts, max_seen_ts, CAST(closed AS INTEGER) AS closed_windows FROM c WHERE closed >= 1"""

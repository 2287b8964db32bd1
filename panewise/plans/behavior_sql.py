"""Reference SQL (DuckDB) for the behaviour-log jobs, used by the tests."""

from panewise.plans.sql_parts import BEHAVIOR_PARSED_SQL, bound, epoch_index

_PV = "b_records WHERE behavior = 'pv'"

INGEST_BEHAVIOR_LOG_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT * FROM b_records"""

BEHAVIOR_LOG_REJECTS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT seq, arrival_ts, line, reason FROM b_parsed WHERE reason IS NOT NULL"""


def _sliding(key: str, count: str, where: str, size: int, slide: int, extra_keys: str = "") -> str:
    k = size // slide
    return f"""p AS (SELECT {epoch_index('ts', slide)} AS pane, {extra_keys}{key} FROM {where}),
  w AS (SELECT pane - j AS w, {extra_keys}{key} FROM p, (SELECT unnest(range(0, {k})) AS j) js),
  c AS (SELECT w, {extra_keys}{key}, count(*) AS {count} FROM w GROUP BY ALL)"""


ITEM_WINDOW_COUNTS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  {_sliding('item_id', 'views', _PV, 3600, 300)}
SELECT {bound('w', 300)} AS window_start, {bound('w', 300, 3600)} AS window_end, item_id, views FROM c"""

HOT_ITEMS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  {_sliding('item_id', 'views', _PV, 3600, 300)},
  r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, item_id) AS rk FROM c)
SELECT {bound('w', 300)} AS window_start, {bound('w', 300, 3600)} AS window_end,
  CAST(rk AS INTEGER) AS rank, item_id, views FROM r WHERE rk <= 3"""

HOT_ITEMS_BY_BEHAVIOR_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  {_sliding('item_id', 'events', 'b_records', 3600, 300, extra_keys='behavior, ')},
  r AS (SELECT *, row_number() OVER (PARTITION BY w, behavior ORDER BY events DESC, item_id) AS rk FROM c)
SELECT {bound('w', 300)} AS window_start, {bound('w', 300, 3600)} AS window_end, behavior,
  CAST(rk AS INTEGER) AS rank, item_id, events FROM r WHERE rk <= 3"""

HOT_CATEGORIES_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  {_sliding('category_id', 'views', _PV, 3600, 300)},
  r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, category_id) AS rk FROM c)
SELECT {bound('w', 300)} AS window_start, {bound('w', 300, 3600)} AS window_end,
  CAST(rk AS INTEGER) AS rank, category_id, views FROM r WHERE rk <= 3"""

HOT_ITEMS_REPORT_SQL = f"""WITH hot AS ({HOT_ITEMS_SQL})
SELECT window_end, 'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
  string_agg('No.' || rank || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rank) AS report
FROM hot GROUP BY window_end"""

_HOUR = epoch_index('ts', 3600)

HOURLY_PAGE_VIEWS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT {bound('h', 3600)} AS window_start, {bound('h', 3600, 3600)} AS window_end, page_views
FROM (SELECT {_HOUR} AS h, count(*) AS page_views FROM {_PV} GROUP BY 1)"""

HOURLY_UNIQUE_VISITORS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT {bound('h', 3600)} AS window_start, {bound('h', 3600, 3600)} AS window_end, visitors
FROM (SELECT {_HOUR} AS h, count(DISTINCT user_id) AS visitors FROM {_PV} GROUP BY 1)"""

# Slot of a user id: h = (h * 71 + code) mod 2^29 over the decimal digits.
_SLOT = ("list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
         "lambda c: CAST(ascii(c) AS BIGINT))), lambda h, c: (h * 71 + c) % 536870912)")

HOURLY_UNIQUE_VISITORS_BITMAP_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT {bound('h', 3600)} AS window_start, {bound('h', 3600, 3600)} AS window_end, bitmap_visitors
FROM (SELECT {_HOUR} AS h, count(DISTINCT {_SLOT}) AS bitmap_visitors FROM {_PV} GROUP BY 1)"""

BITMAP_UNDERCOUNT_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT {bound('h', 3600)} AS window_start, visitors, bitmap_visitors, visitors - bitmap_visitors AS lost
FROM (SELECT {_HOUR} AS h, count(DISTINCT user_id) AS visitors, count(DISTINCT {_SLOT}) AS bitmap_visitors
      FROM {_PV} GROUP BY 1)"""

USER_BITMAP_SLOTS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  u AS (SELECT DISTINCT user_id FROM b_records),
  s AS (SELECT user_id, {_SLOT} AS slot FROM u)
SELECT user_id, slot, count(*) OVER (PARTITION BY slot) AS users_in_slot FROM s"""

RUNNING_BITMAP_VISITORS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  v AS (SELECT seq, user_id, {_HOUR} AS h, {_SLOT} AS slot FROM {_PV}),
  f AS (SELECT h, slot, min(seq) AS first_seq FROM v GROUP BY ALL),
  m AS (SELECT v.seq, v.h, v.user_id, (SELECT count(*) FROM f WHERE f.h = v.h AND f.first_seq <= v.seq) AS n FROM v)
SELECT seq, {bound('h', 3600)} AS window_start, user_id, n AS running_bitmap_visitors FROM m"""

DAILY_UNIQUE_VISITORS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS visitors, count(*) AS page_views
FROM {_PV} GROUP BY 1"""

HOURLY_BEHAVIOR_COUNTS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT {bound('h', 3600)} AS window_start, behavior, events, users
FROM (SELECT {_HOUR} AS h, behavior, count(*) AS events, count(DISTINCT user_id) AS users
      FROM b_records GROUP BY ALL)"""

ITEM_DAILY_VISITORS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT CAST(ts AS DATE) AS day, item_id, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM {_PV} GROUP BY ALL"""

LATE_BEHAVIOR_ROWS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  m AS (SELECT seq, ts, behavior,
          max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
        FROM b_records),
  c AS (SELECT seq, ts, max_seen_ts,
          (SELECT count(*) FROM range(0, 12) j(j)
           WHERE ({epoch_index('ts', 300)} - j) * 300000000 + 3600000000 <= epoch_us(max_seen_ts)) AS closed
        FROM m WHERE behavior = 'pv' AND max_seen_ts IS NOT NULL)
SELECT seq, ts, max_seen_ts, CAST(closed AS INTEGER) AS closed_windows FROM c WHERE closed >= 1"""

DAILY_VISITOR_PEAKS_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  p AS (SELECT DISTINCT {epoch_index('ts', 300)} AS pane, user_id FROM {_PV}),
  w AS (SELECT pane - j AS w, count(DISTINCT user_id) AS visitors
        FROM p, (SELECT unnest(range(0, 12)) AS j) js GROUP BY ALL),
  d AS (SELECT {bound('w', 300)} AS window_start, {bound('w', 300, 3600)} AS window_end, visitors FROM w)
SELECT CAST(window_start AS DATE) AS day, window_start, window_end, visitors FROM d
QUALIFY row_number() OVER (PARTITION BY CAST(window_start AS DATE) ORDER BY visitors DESC, window_start) = 1"""

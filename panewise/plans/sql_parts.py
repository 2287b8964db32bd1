"""Shared fragments of the reference SQL used to test the jobs in DuckDB.

Each constant is a DuckDB query (or CTE body) over tables registered as views
under their own names.  They restate the parsing and counting rules
independently of the Spark code, so a job can be compared row by row.
"""

# Strip leading/trailing characters of code 32 or below.
def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def strict_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def strict_int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def epoch_index(ts: str, step_seconds: int) -> str:
    """Index of the epoch-aligned step holding a TIMESTAMP."""
    return f"CAST(floor(epoch_us({ts}) / {step_seconds * 1_000_000}.0) AS BIGINT)"


def bound(index: str, step_seconds: int, extra_seconds: int = 0) -> str:
    return f"make_timestamp({index} * {step_seconds * 1_000_000} + {extra_seconds * 1_000_000})"


# Valid behaviour records, one per distinct seq, with the reject reason of
# the others.
BEHAVIOR_PARSED_SQL = f"""
  b_raw AS (SELECT DISTINCT seq, arrival_ts, line FROM behavior_log),
  b_split AS (SELECT seq, arrival_ts, line, string_split(line, ',') AS p FROM b_raw),
  b_fields AS (
    SELECT seq, arrival_ts, line, len(p) AS n,
      {strict_bigint(strip('p[1]'))} AS user_id,
      {strict_bigint(strip('p[2]'))} AS item_id,
      {strict_int(strip('p[3]'))} AS category_id,
      {strip('p[4]')} AS behavior,
      {strict_bigint(strip('p[5]'))} AS secs0
    FROM b_split),
  b_parsed AS (
    SELECT *, CASE WHEN secs0 BETWEEN 0 AND 253402300799 THEN secs0 END AS secs,
      CASE WHEN line IS NULL THEN 'null line'
           WHEN n < 5 THEN 'too few fields'
           WHEN user_id IS NULL THEN 'bad user_id'
           WHEN item_id IS NULL THEN 'bad item_id'
           WHEN category_id IS NULL THEN 'bad category_id'
           WHEN NOT coalesce(secs0 BETWEEN 0 AND 253402300799, false) THEN 'bad time'
      END AS reason
    FROM b_fields),
  b_records AS (
    SELECT seq, arrival_ts, user_id, item_id, category_id, behavior, make_timestamp(secs * 1000000) AS ts
    FROM b_parsed WHERE reason IS NULL)"""


# Valid access records, one per distinct seq, with reject reasons.
ACCESS_PARSED_SQL = r"""
  a_raw AS (SELECT DISTINCT seq, arrival_ts, line FROM access_log),
  a_tok AS (SELECT seq, arrival_ts, line, string_split(line, ' ') AS t FROM a_raw),
  a_f AS (
    SELECT seq, arrival_ts, line, len(t) AS n, t[1] AS ip, t[2] AS user_id, t[4] AS clock, t[5] AS off,
      t[len(t) - 1] AS method, t[len(t)] AS url
    FROM a_tok),
  a_g AS (
    SELECT *,
      CASE WHEN regexp_full_match(clock, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND CAST(substr(clock, 18, 2) AS INTEGER) <= 59
           THEN try_strptime(clock, '%d/%m/%Y:%H:%M:%S') END AS local_ts,
      CASE WHEN regexp_full_match(off, '[+-][0-9]{4}') AND CAST(substr(off, 4, 2) AS INTEGER) < 60
           THEN (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                * (CAST(substr(off, 2, 2) AS BIGINT) * 3600 + CAST(substr(off, 4, 2) AS BIGINT) * 60) END AS off_secs
    FROM a_f),
  a_parsed AS (
    SELECT *, make_timestamp(epoch_us(local_ts) - off_secs * 1000000) AS ts,
      CASE WHEN line IS NULL THEN 'null line'
           WHEN n NOT IN (7, 8) THEN 'wrong token count'
           WHEN local_ts IS NULL THEN 'bad date or time'
           WHEN off_secs IS NULL THEN 'bad offset'
           WHEN NOT coalesce(regexp_full_match(method, '[A-Za-z]+'), false) THEN 'bad method'
           WHEN NOT coalesce(starts_with(url, '/'), false) THEN 'bad url'
      END AS reason
    FROM a_g),
  a_records AS (
    SELECT seq, arrival_ts, ip, user_id, ts, method, url FROM a_parsed WHERE reason IS NULL)"""

# Valid order records, one per distinct seq, with reject reasons.
ORDER_PARSED_SQL = f"""
  o_raw AS (SELECT DISTINCT seq, arrival_ts, line FROM order_log),
  o_split AS (SELECT seq, arrival_ts, line, string_split(line, ',') AS p FROM o_raw),
  o_fields AS (
    SELECT seq, arrival_ts, line, len(p) AS n,
      {strict_bigint(strip('p[1]'))} AS order_id,
      {strip('p[2]')} AS event_type,
      {strip('p[3]')} AS tx_id,
      {strict_bigint(strip('p[4]'))} AS secs0
    FROM o_split),
  o_parsed AS (
    SELECT *,
      CASE WHEN line IS NULL THEN 'null line'
           WHEN n < 4 THEN 'too few fields'
           WHEN order_id IS NULL THEN 'bad order_id'
           WHEN NOT coalesce(secs0 BETWEEN 0 AND 253402300799, false) THEN 'bad time'
      END AS reason
    FROM o_fields),
  o_records AS (
    SELECT seq, arrival_ts, order_id, event_type, tx_id, make_timestamp(secs0 * 1000000) AS ts
    FROM o_parsed WHERE reason IS NULL)"""


def sliding_sql(source: str, keys: str, count: str, size: int, slide: int) -> str:
    """CTEs ``sp`` (pane counts) .. ``sc`` (window counts, index ``w``)."""
    k = size // slide
    return f"""sp AS (SELECT {epoch_index('ts', slide)} AS pane, {keys}, count(*) AS n FROM {source} GROUP BY ALL),
  sw AS (SELECT pane - j AS w, {keys}, n FROM sp, (SELECT unnest(range(0, {k})) AS j) js),
  sc AS (SELECT w, {keys}, sum(n)::BIGINT AS {count} FROM sw GROUP BY ALL)"""

"""Reference SQL (DuckDB) for the order-log jobs, used by the tests."""

from panewise.plans.sql_parts import ORDER_PARSED_SQL, bound, epoch_index

INGEST_ORDER_LOG_SQL = f"WITH {ORDER_PARSED_SQL} SELECT * FROM o_records"

ORDER_LOG_REJECTS_SQL = f"""WITH {ORDER_PARSED_SQL}
SELECT seq, arrival_ts, line, reason FROM o_parsed WHERE reason IS NOT NULL"""

_RESULTS = f"""{ORDER_PARSED_SQL},
  c AS (SELECT * FROM o_records WHERE event_type = 'create'),
  p AS (SELECT * FROM o_records WHERE event_type = 'pay'),
  nxt AS (
    SELECT c.order_id, c.ts AS create_ts, c.seq AS create_seq, p.ts AS pay_ts, p.seq AS pay_seq, p.tx_id,
      row_number() OVER (PARTITION BY c.seq ORDER BY p.ts, p.seq) AS k
    FROM c LEFT JOIN p ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq))),
  results AS (
    SELECT order_id, create_ts, create_seq, ok,
      CASE WHEN ok THEN 'paid' ELSE 'timeout' END AS status,
      CASE WHEN ok THEN pay_ts END AS pay_ts, CASE WHEN ok THEN pay_seq END AS pay_seq,
      CASE WHEN ok THEN tx_id END AS tx_id
    FROM (SELECT *, coalesce(epoch_us(pay_ts) - epoch_us(create_ts) < 15000000, false) AS ok FROM nxt WHERE k = 1))"""

ORDER_PAYMENT_RESULTS_SQL = f"""WITH {_RESULTS}
SELECT order_id, create_ts, create_seq, status, pay_ts, pay_seq, tx_id FROM results"""

ORDER_HOURLY_OUTCOMES_SQL = f"""WITH {_RESULTS}
SELECT {bound(epoch_index('create_ts', 3600), 3600)} AS window_start, count(*) AS creates,
  count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'timeout') AS timeouts
FROM results GROUP BY 1"""

UNMATCHED_PAYMENTS_SQL = f"""WITH {_RESULTS}
SELECT p.seq, p.order_id, p.ts, p.tx_id,
  EXISTS (SELECT 1 FROM c WHERE c.order_id = p.order_id) AS has_create
FROM p WHERE p.seq NOT IN (SELECT pay_seq FROM results WHERE pay_seq IS NOT NULL)"""

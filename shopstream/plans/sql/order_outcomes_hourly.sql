WITH ordered AS (
  SELECT order_id, status, seq, ts, nullif(pay_id, '') AS pay_id,
         row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS pos
  FROM order_log),
creates AS (SELECT * FROM ordered WHERE status = 'create'),
pays AS (SELECT * FROM ordered WHERE status = 'pay'),
firsts AS (
  SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts,
         arg_min(p.seq, p.pos) AS pay_seq, min(p.ts) AS pay_ts_s, arg_min(p.pay_id, p.pos) AS pay_id
  FROM creates c LEFT JOIN pays p ON p.order_id = c.order_id AND p.pos > c.pos
  GROUP BY c.order_id, c.seq, c.ts),
outcomes AS (
  SELECT *, CASE WHEN pay_ts_s IS NOT NULL AND pay_ts_s - create_ts < 900 THEN 'pay' ELSE 'timeout' END AS outcome
  FROM firsts)
SELECT make_timestamp((create_ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS created,
       count(*) FILTER (WHERE outcome = 'pay') AS paid, count(*) FILTER (WHERE outcome = 'timeout') AS timed_out,
       (count(*) FILTER (WHERE outcome = 'pay'))::DOUBLE / count(*) AS paid_share
FROM outcomes GROUP BY 1

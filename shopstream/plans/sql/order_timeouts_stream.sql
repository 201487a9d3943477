WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM order_log),
kept AS (SELECT * FROM marked WHERE m IS NULL OR ts >= m),
ordered AS (
  SELECT order_id, status, seq, ts, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS pos FROM kept),
creates AS (SELECT * FROM ordered WHERE status = 'create'),
pays AS (SELECT * FROM ordered WHERE status = 'pay'),
firsts AS (
  SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts, min(p.ts) AS pay_ts_s
  FROM creates c LEFT JOIN pays p ON p.order_id = c.order_id AND p.pos > c.pos
  GROUP BY c.order_id, c.seq, c.ts)
SELECT order_id, create_seq,
       CASE WHEN pay_ts_s IS NOT NULL AND pay_ts_s - create_ts < 900 THEN 'pay' ELSE 'timeout' END AS outcome,
       make_timestamp(create_ts * 1000000) AS create_ts, make_timestamp((create_ts + 900) * 1000000) AS deadline
FROM firsts

WITH ordered AS (
  SELECT order_id, status, seq, ts, nullif(pay_id, '') AS pay_id,
         row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS pos
  FROM order_log),
creates AS (SELECT * FROM ordered WHERE status = 'create'),
pays AS (SELECT * FROM ordered WHERE status = 'pay'),
firsts AS (
  SELECT c.order_id, c.seq AS create_seq, c.ts AS create_ts,
         arg_min(p.seq, p.pos) AS pay_seq, min(p.ts) AS pay_ts, arg_min(p.pay_id, p.pos) AS pay_id
  FROM creates c JOIN pays p ON p.order_id = c.order_id AND p.pos > c.pos
  GROUP BY c.order_id, c.seq, c.ts),
paid AS (SELECT * FROM firsts WHERE pay_ts - create_ts < 900)
SELECT p.order_id, p.create_seq, p.pay_seq, p.pay_id, make_timestamp(p.create_ts * 1000000) AS create_ts,
       make_timestamp(p.pay_ts * 1000000) AS pay_ts, make_timestamp(min(r.ts) * 1000000) AS receipt_ts,
       count(*) AS n_receipts
FROM paid p JOIN receipt_log r ON r.pay_id = p.pay_id AND abs(r.ts - p.pay_ts) <= 5
GROUP BY ALL

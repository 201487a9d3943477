WITH pays AS (
  SELECT seq AS pay_seq, pay_id, order_id, ts AS pts FROM order_log
  WHERE status = 'pay' AND pay_id IS NOT NULL AND pay_id <> ''),
recs AS (SELECT seq AS receipt_seq, pay_id, pay_channel, ts AS rts FROM receipt_log),
pairs AS (
  SELECT p.pay_id, p.order_id, p.pay_seq, r.receipt_seq, p.pts, r.rts, r.pay_channel
  FROM pays p JOIN recs r ON p.pay_id = r.pay_id AND abs(r.rts - p.pts) <= 5)
SELECT make_timestamp((pts // 3600 + 1) * 3600 * 1000000) AS window_end, pay_channel,
       count(*) AS pairs,
       round(quantile_cont(rts - pts, 0.5), 3) AS median_s,
       round(quantile_cont(rts - pts, 0.95), 3) AS p95_s
FROM pairs
GROUP BY ALL

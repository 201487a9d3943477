WITH pays AS (
  SELECT seq AS pay_seq, pay_id, order_id, ts AS pts FROM order_log
  WHERE status = 'pay' AND pay_id IS NOT NULL AND pay_id <> ''),
recs AS (SELECT seq AS receipt_seq, pay_id, pay_channel, ts AS rts FROM receipt_log),
pairs AS (
  SELECT p.pay_id, p.order_id, p.pay_seq, r.receipt_seq, p.pts, r.rts, r.pay_channel
  FROM pays p JOIN recs r ON p.pay_id = r.pay_id AND abs(r.rts - p.pts) <= 5)
SELECT 'matched' AS tag, pay_id, pay_seq, receipt_seq, order_id, make_timestamp(pts * 1000000) AS pay_ts,
       make_timestamp(rts * 1000000) AS receipt_ts, pay_channel FROM pairs
UNION ALL
SELECT 'unmatched_payment', pay_id, pay_seq, NULL, order_id, make_timestamp(pts * 1000000), NULL, NULL
FROM pays WHERE pay_seq NOT IN (SELECT pay_seq FROM pairs)
UNION ALL
SELECT 'unmatched_receipt', pay_id, NULL, receipt_seq, NULL, NULL, make_timestamp(rts * 1000000), pay_channel
FROM recs WHERE receipt_seq NOT IN (SELECT receipt_seq FROM pairs)

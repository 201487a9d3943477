WITH pays AS (SELECT order_id, pay_id, ts FROM order_log WHERE status = 'pay' AND pay_id <> ''),
paid AS (
  SELECT order_id, count(DISTINCT pay_id) AS payments, min(p.ts) AS first_paid,
         count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM receipt_log r WHERE r.pay_id = p.pay_id AND abs(r.ts - p.ts) <= 5) THEN pay_id END) AS confirmed
  FROM pays p GROUP BY order_id)
SELECT o.order_id, make_timestamp(min(o.ts) FILTER (WHERE status = 'create') * 1000000) AS created_ts,
       arg_max(status, (o.ts, o.seq)) AS last_status, make_timestamp(max(o.ts) * 1000000) AS last_ts,
       coalesce(any_value(payments), 0) AS payments, make_timestamp(any_value(first_paid) * 1000000) AS first_paid_ts,
       coalesce(any_value(confirmed), 0) AS confirmed
FROM order_log o LEFT JOIN paid ON paid.order_id = o.order_id GROUP BY o.order_id

SELECT seq, order_id, status, nullif(pay_id, '') AS pay_id, make_timestamp(ts * 1000000) AS event_time
FROM order_log WHERE order_id IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL

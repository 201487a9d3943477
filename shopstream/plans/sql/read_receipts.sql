SELECT seq, pay_id, pay_channel, make_timestamp(ts * 1000000) AS event_time
FROM receipt_log WHERE pay_id IS NOT NULL AND ts IS NOT NULL

SELECT seq, user_id, status, make_timestamp(ts * 1000000) AS event_time
FROM login_log WHERE user_id IS NOT NULL AND status IS NOT NULL AND ts IS NOT NULL

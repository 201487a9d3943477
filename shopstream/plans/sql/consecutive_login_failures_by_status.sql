WITH o AS (
  SELECT user_id, seq, ts, lead(ts, 2) OVER (ORDER BY ts, seq) AS ts2
  FROM login_log WHERE status = 'fail')
SELECT user_id, seq AS first_seq, make_timestamp(ts * 1000000) AS first_fail_ts,
       make_timestamp(ts2 * 1000000) AS last_fail_ts, 3 AS n_fails
FROM o WHERE ts2 IS NOT NULL AND ts2 - ts < 5

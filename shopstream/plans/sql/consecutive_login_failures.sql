WITH o AS (
  SELECT user_id, seq, ts, coalesce(status = 'fail', false) AS f,
         lead(coalesce(status = 'fail', false), 1) OVER w AS f1,
         lead(coalesce(status = 'fail', false), 2) OVER w AS f2,
         lead(ts, 2) OVER w AS ts2
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, make_timestamp(ts * 1000000) AS first_fail_ts,
       make_timestamp(ts2 * 1000000) AS last_fail_ts, 3 AS n_fails
FROM o WHERE f AND f1 AND f2 AND ts2 - ts < 5

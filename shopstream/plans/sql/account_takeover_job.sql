WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS pos FROM login_log),
marked AS (
  SELECT *, coalesce(status = 'fail', false) AS failed,
         max(CASE WHEN coalesce(status = 'fail', false) THEN NULL ELSE pos END)
           OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM ordered),
spans AS (
  SELECT *, failed AND lag(failed, 2) OVER w AND lag(failed) OVER w AND ts - lag(ts, 2) OVER w < 5 AS burst
  FROM marked WINDOW w AS (PARTITION BY user_id ORDER BY pos)),
runs AS (
  SELECT user_id, run, count(*) AS failures, min(ts) AS first_ts FROM spans WHERE failed GROUP BY ALL HAVING bool_or(burst))
SELECT s.user_id, s.seq AS success_seq, make_timestamp(s.ts * 1000000) AS success_ts, s.ip, r.failures,
       make_timestamp(r.first_ts * 1000000) AS first_fail_ts,
       EXISTS (SELECT 1 FROM ordered e WHERE e.user_id = s.user_id AND e.status = 'success' AND e.ip = s.ip AND e.pos < s.pos) AS known_ip
FROM spans s JOIN runs r ON r.user_id = s.user_id AND r.run IS NOT DISTINCT FROM s.run WHERE s.status = 'success'

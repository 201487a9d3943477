WITH used AS (SELECT seq, ts FROM user_behavior WHERE ts IS NOT NULL),
marked AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM used)
SELECT seq, make_timestamp(ts * 1000000) AS event_time, make_timestamp(m * 1000000) AS prev_max_ts, m - ts AS behind_s
FROM marked WHERE ts < m

WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM login_log)
SELECT seq, user_id, status, make_timestamp(ts * 1000000) AS event_time, make_timestamp((m - 3) * 1000000) AS wm,
       coalesce(ts < m - 3, false) AS is_behind
FROM marked

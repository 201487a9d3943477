WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS starts FROM valid),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM marked)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session

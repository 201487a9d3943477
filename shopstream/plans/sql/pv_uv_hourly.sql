WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv')
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv, count(*)::DOUBLE / count(DISTINCT user_id) AS views_per_visitor
FROM views GROUP BY 1

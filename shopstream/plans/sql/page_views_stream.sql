WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
marked AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM views)
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM marked WHERE m IS NULL OR (ts // 3600 + 1) * 3600 > m GROUP BY 1

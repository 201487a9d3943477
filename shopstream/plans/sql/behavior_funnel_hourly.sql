WITH valid AS (
  SELECT user_id, behavior, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL)
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE / count(*) FILTER (WHERE behavior = 'pv') END
         AS buy_per_view
FROM valid GROUP BY 1

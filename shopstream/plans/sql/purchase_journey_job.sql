WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
actions AS (SELECT DISTINCT user_id, item_id, behavior, ts FROM valid),
bought AS (
  SELECT user_id, item_id, ts, lag(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts) AS before FROM actions WHERE behavior = 'buy')
SELECT b.user_id, b.item_id, make_timestamp(b.ts * 1000000) AS purchase_ts, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts, count(*) FILTER (WHERE behavior = 'fav') AS favourites,
       make_timestamp(min(a.ts) FILTER (WHERE behavior = 'pv') * 1000000) AS first_view_ts
FROM bought b JOIN actions a ON a.user_id = b.user_id AND a.item_id = b.item_id AND a.ts <= b.ts AND (b.before IS NULL OR a.ts > b.before)
GROUP BY b.user_id, b.item_id, b.ts

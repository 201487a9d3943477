WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL)
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS event_time, count(*) AS deliveries
FROM valid GROUP BY user_id, item_id, category_id, behavior, ts

WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv')
SELECT seq, user_id, item_id, category_id, make_timestamp(ts * 1000000) AS event_time FROM views

WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
counts AS (
  SELECT e, category_id, count(*) AS cnt
  FROM (SELECT category_id, (ts // 300 + i) * 300 AS e FROM views, range(1, 13) r(i)) GROUP BY ALL),
ranked AS (
  SELECT e, category_id, cnt,
         row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rank
  FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end, rank::INTEGER AS rank, category_id, cnt
FROM ranked WHERE rank <= 5

WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
counts AS (
  SELECT e, item_id, count(*) AS cnt
  FROM (SELECT item_id, (ts // 300 + i) * 300 AS e FROM views, range(1, 13) r(i)) GROUP BY ALL),
ranked AS (
  SELECT * FROM (SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank
  FROM counts) WHERE rank <= 5),
cur AS (SELECT e, rank, item_id, cnt FROM ranked),
prev AS (SELECT e + 300 AS e, rank, item_id, cnt FROM ranked),
changes AS (
  SELECT e, true AS is_add, rank, item_id, cnt FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
  UNION ALL
  SELECT e, false AS is_add, rank, item_id, cnt FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur))
SELECT make_timestamp(e * 1000000) AS window_end, is_add, rank::INTEGER AS rank, item_id, cnt FROM changes

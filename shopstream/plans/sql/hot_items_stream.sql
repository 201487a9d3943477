WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
marked AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM views),
counts AS (
  SELECT e, item_id, count(*) AS cnt
  FROM (SELECT item_id, m, (ts // 300 + i) * 300 AS e FROM marked, range(1, 13) r(i))
  WHERE m IS NULL OR e > m GROUP BY e, item_id),
ranked AS (
  SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end, rank::INTEGER AS rank, item_id, cnt FROM ranked WHERE rank <= 5

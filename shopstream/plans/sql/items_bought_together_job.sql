WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
bought AS (SELECT DISTINCT user_id, item_id, ts FROM valid WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS with_item_id, count(DISTINCT a.user_id) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id AND abs(a.ts - b.ts) <= 3600 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, with_item_id) AS rank FROM pairs)
SELECT item_id, rank::INTEGER AS rank, with_item_id, buyers FROM ranked WHERE rank <= 5

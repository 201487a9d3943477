WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
marked AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM views),
counted AS (SELECT * FROM marked WHERE m IS NULL OR (ts // 3600 + 1) * 3600 > m),
firsts AS (SELECT (ts // 3600 + 1) * 3600 AS e, user_id, min(seq) AS first_seq FROM counted GROUP BY 1, 2)
SELECT make_timestamp(e * 1000000) AS window_end, user_id, first_seq,
       row_number() OVER (PARTITION BY e ORDER BY first_seq) AS running_uv
FROM firsts

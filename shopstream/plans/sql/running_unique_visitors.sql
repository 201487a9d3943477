WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
firsts AS (
  SELECT (ts // 3600 + 1) * 3600 AS e, user_id, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS first_ts
  FROM views GROUP BY 1, 2)
SELECT make_timestamp(e * 1000000) AS window_end, user_id, first_seq, make_timestamp(first_ts * 1000000) AS first_ts,
       row_number() OVER (PARTITION BY e ORDER BY first_ts, first_seq) AS running_uv
FROM firsts

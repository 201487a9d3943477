WITH views AS (
  SELECT seq, user_id, item_id, category_id, ts FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND ts IS NOT NULL AND behavior = 'pv'),
counts AS (
  SELECT e, item_id, count(*) AS cnt
  FROM (SELECT item_id, (ts // 300 + i) * 300 AS e FROM views, range(1, 13) r(i)) GROUP BY ALL),
ranked AS (
  SELECT e, item_id, cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rank
  FROM counts)
SELECT make_timestamp(e * 1000000) AS window_end,
       repeat('=', 35) || chr(10) || 'window end: ' || strftime(make_timestamp(e * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('NO ' || rank || ': item_id = ' || item_id || ' views = ' || cnt || chr(10), '' ORDER BY rank)
       || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ranked WHERE rank <= 5 GROUP BY e

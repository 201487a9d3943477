WITH used AS (
  SELECT seq, user_id, ad_id, province, ts,
         ((ts + 8 * 3600) // 86400) AS d
  FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, d ORDER BY ts, seq) AS click_no FROM used)
SELECT make_timestamp(e * 1000000) AS window_end, province, count(*) AS cnt
FROM (SELECT province, (ts // 300 + i) * 300 AS e FROM numbered, range(1, 13) r(i) WHERE click_no <= 2)
GROUP BY ALL

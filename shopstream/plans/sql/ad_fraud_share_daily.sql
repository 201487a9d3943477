WITH used AS (
  SELECT seq, user_id, ad_id, province, ts, ((ts + 8 * 3600) // 86400) AS d
  FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, d ORDER BY ts, seq) AS click_no FROM used)
SELECT province, DATE '1970-01-01' + d::INTEGER AS day, count(*) AS clicks,
       count(*) FILTER (WHERE click_no <= 2) AS passed, count(*) FILTER (WHERE click_no > 2) AS dropped,
       (count(*) FILTER (WHERE click_no > 2))::DOUBLE / count(*) AS dropped_share
FROM numbered GROUP BY province, d

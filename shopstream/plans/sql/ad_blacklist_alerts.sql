WITH used AS (
  SELECT seq, user_id, ad_id, province, ts,
         ((ts + 8 * 3600) // 86400) AS d
  FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, d ORDER BY ts, seq) AS click_no FROM used)
SELECT user_id, ad_id, DATE '1970-01-01' + d::INTEGER AS day, seq, make_timestamp(ts * 1000000) AS alert_ts,
       'click over 2times.' AS message
FROM numbered WHERE click_no = 3

WITH lines AS (
  SELECT seq, line, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f
  FROM access_log),
feeds AS (
  SELECT 'user_behavior' AS feed, seq, ts * 1000 AS ms, user_id IS NULL OR category_id IS NULL AS lacking,
         to_json((user_id, item_id, category_id, behavior, ts))::VARCHAR AS content FROM user_behavior
  UNION ALL SELECT 'access_log', seq, epoch_ms(CASE
           WHEN len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END), false, line FROM lines
  UNION ALL SELECT 'ad_clicks', seq, ts * 1000, user_id IS NULL OR ad_id IS NULL, to_json((user_id, ad_id, province, city, ts))::VARCHAR FROM ad_clicks
  UNION ALL SELECT 'login_log', seq, ts * 1000, status IS NULL, to_json((user_id, ip, status, ts))::VARCHAR FROM login_log
  UNION ALL SELECT 'order_log', seq, ts * 1000, false, to_json((order_id, status, pay_id, ts))::VARCHAR FROM order_log
  UNION ALL SELECT 'receipt_log', seq, ts * 1000, false, to_json((pay_id, pay_channel, ts))::VARCHAR FROM receipt_log
  UNION ALL SELECT 'channel_events', seq, ts_ms, false, to_json((channel, behavior, ts_ms))::VARCHAR FROM channel_events),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, content ORDER BY seq) > 1 AS again,
         max(ms) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms AS behind_ms FROM feeds)
SELECT feed, (make_timestamp((ms + 28800000) * 1000))::DATE AS day, count(*) AS total, count(*) FILTER (WHERE lacking OR ms IS NULL) AS bad,
       count(*) FILTER (WHERE again) AS repeated, count(*) FILTER (WHERE behind_ms > 0) AS behind,
       greatest(coalesce(max(behind_ms), 0), 0) AS max_behind_ms
FROM marked GROUP BY ALL

WITH fields AS (
  SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f FROM access_log),
rows AS (
  SELECT epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS ts, 'page' AS kind FROM fields
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND f[6] = 'GET' AND NOT regexp_matches(f[7], '\.(css|js|png|ico|jpg)$')
  UNION ALL SELECT ts, behavior FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IN ('pv', 'buy')
  UNION ALL SELECT ts, 'ad' FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
  UNION ALL SELECT ts, status FROM login_log WHERE status = 'fail'
  UNION ALL SELECT ts, status FROM order_log WHERE status IN ('create', 'pay')
  UNION ALL SELECT ts, 'receipt' FROM receipt_log
  UNION ALL SELECT ts_ms // 1000, behavior FROM channel_events WHERE behavior = 'INSTALL')
SELECT make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (WHERE kind = 'page') AS page_requests, count(*) FILTER (WHERE kind = 'pv') AS item_views,
       count(*) FILTER (WHERE kind = 'buy') AS purchases, count(*) FILTER (WHERE kind = 'ad') AS ad_clicks,
       count(*) FILTER (WHERE kind = 'fail') AS failed_logins, count(*) FILTER (WHERE kind = 'create') AS orders_created,
       count(*) FILTER (WHERE kind = 'pay') AS payments, count(*) FILTER (WHERE kind = 'receipt') AS receipts,
       count(*) FILTER (WHERE kind = 'INSTALL') AS installs
FROM rows WHERE ts IS NOT NULL GROUP BY 1

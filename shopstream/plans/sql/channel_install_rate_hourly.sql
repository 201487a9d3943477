WITH counts AS (
  SELECT make_timestamp((ts_ms // 3600000 + 1) * 3600000 * 1000) AS window_end, channel,
         count(*) FILTER (WHERE behavior = 'CLICK') AS clicks,
         count(*) FILTER (WHERE behavior = 'INSTALL') AS installs,
         count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls
  FROM channel_events WHERE ts_ms IS NOT NULL
  GROUP BY ALL)
SELECT window_end, channel, clicks, installs, uninstalls,
       installs::DOUBLE / NULLIF(clicks, 0) AS install_rate,
       uninstalls::DOUBLE / NULLIF(installs, 0) AS uninstall_rate
FROM counts

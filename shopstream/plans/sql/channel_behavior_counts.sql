WITH kept AS (SELECT channel, behavior, ts_ms FROM channel_events WHERE behavior IS DISTINCT FROM 'UNINSTALL')
SELECT make_timestamp(e * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM (SELECT channel, behavior, (ts_ms // 3000 + i) * 3000 AS e FROM kept, range(1, 1201) r(i))
GROUP BY ALL

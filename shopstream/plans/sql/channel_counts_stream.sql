WITH kept AS (SELECT seq, channel, behavior, ts_ms FROM channel_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
marked AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM kept)
SELECT make_timestamp(e * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM (SELECT channel, behavior, m, (ts_ms // 3000 + i) * 3000 AS e FROM marked, range(1, 1201) r(i))
WHERE m IS NULL OR e > m
GROUP BY ALL

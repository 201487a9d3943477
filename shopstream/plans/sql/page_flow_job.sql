WITH lines AS (
  SELECT seq, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS s
  FROM access_log),
fields AS (SELECT seq, string_split(s, ' ') AS f FROM lines),
parsed AS (
  SELECT seq, f[1] AS ip, f[6] AS method, f[7] AS url,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS event_time
  FROM fields WHERE len(f) >= 7),
hits AS (
  SELECT ip, url, seq, epoch(event_time)::BIGINT AS ts FROM parsed
  WHERE event_time IS NOT NULL AND method = 'GET' AND NOT (ends_with(url, '.css') OR ends_with(url, '.js')
    OR ends_with(url, '.png') OR ends_with(url, '.ico') OR ends_with(url, '.jpg'))),
following AS (
  SELECT url AS from_url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts
  FROM hits WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)),
moves AS (
  SELECT from_url, to_url, count(*) AS moves FROM following WHERE next_ts - ts <= 1800 AND from_url <> to_url GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY from_url ORDER BY moves DESC, to_url) AS rank,
         sum(moves) OVER (PARTITION BY from_url) AS total FROM moves)
SELECT from_url, rank::INTEGER AS rank, to_url, moves, moves::DOUBLE / total AS share FROM ranked WHERE rank <= 5

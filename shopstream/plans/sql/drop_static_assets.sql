WITH lines AS (
  SELECT seq, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS s
  FROM access_log),
fields AS (SELECT seq, string_split(s, ' ') AS f FROM lines),
parsed AS (
  SELECT seq, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS event_time
  FROM fields WHERE len(f) >= 7),
requests AS (SELECT * FROM parsed WHERE event_time IS NOT NULL),
hits AS (
  SELECT seq, url, epoch(event_time)::BIGINT AS ts, event_time FROM requests
  WHERE method = 'GET' AND NOT (ends_with(url, '.css') OR ends_with(url, '.js')
    OR ends_with(url, '.png') OR ends_with(url, '.ico') OR ends_with(url, '.jpg')))
SELECT seq, ip, user_id, event_time, method, url FROM requests
WHERE NOT (ends_with(url, '.css') OR ends_with(url, '.js') OR ends_with(url, '.png')
  OR ends_with(url, '.ico') OR ends_with(url, '.jpg'))

WITH seen AS (SELECT * FROM order_log WHERE ts < 1749081600),
ordered AS (
  SELECT order_id, status, seq, ts, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS pos FROM seen),
creates AS (SELECT * FROM ordered WHERE status = 'create')
SELECT c.order_id, c.seq AS create_seq, make_timestamp(c.ts * 1000000) AS create_ts,
       make_timestamp((c.ts + 900) * 1000000) AS deadline
FROM creates c
WHERE c.ts + 900 <= 1749081600
  AND NOT EXISTS (SELECT 1 FROM ordered p WHERE p.order_id = c.order_id AND p.status = 'pay'
                  AND p.pos > c.pos AND p.ts < c.ts + 900)

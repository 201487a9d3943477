WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
buyers AS (
  SELECT user_id, count(*) AS purchases, max(ts) AS last
  FROM (SELECT DISTINCT user_id, item_id, ts FROM valid WHERE behavior = 'buy') GROUP BY user_id),
placed AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last) - 1 AS staler, rank() OVER (ORDER BY purchases) - 1 AS rarer FROM buyers)
SELECT user_id, purchases, make_timestamp(last * 1000000) AS last_purchase_ts,
       (1 + 5 * staler // n)::INTEGER AS recency_score, (1 + 5 * rarer // n)::INTEGER AS frequency_score FROM placed

WITH valid AS (
  SELECT * FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT DISTINCT user_id, (make_timestamp((ts + 28800) * 1000000))::DATE AS day FROM valid WHERE behavior = 'pv'),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, any_value(cohort) AS cohort, count(*) AS returned,
       count(*)::DOUBLE / any_value(cohort) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY first_day, day

-- uses: timed_events
WITH gaps AS (
    SELECT category_id, user_id, bought_on - lag(bought_on) OVER (PARTITION BY category_id, user_id ORDER BY bought_on) AS gap
    FROM (SELECT DISTINCT category_id, user_id, event_ts::DATE AS bought_on FROM timed_events WHERE event_type = 'purchase')
)
SELECT category_id, count(*) AS repeat_buyers, avg(gap) AS mean_gap_days
FROM (SELECT category_id, avg(gap) AS gap FROM gaps WHERE gap IS NOT NULL GROUP BY category_id, user_id)
GROUP BY category_id

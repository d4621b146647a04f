-- uses: timed_events
WITH buyers AS (
    SELECT user_id, min(event_ts::DATE) FILTER (event_type = 'purchase') AS first_purchase_date
    FROM timed_events GROUP BY user_id
    HAVING bool_or(event_type = 'view' AND strftime(event_ts, '%m%d') <> '1111')
       AND count(DISTINCT category_id) FILTER (event_type = 'purchase' AND strftime(event_ts, '%m%d') <> '1111') > 2
), calendar AS (
    SELECT *, first_purchase_date - back::INT AS on_date FROM buyers, range(15) days(back)
)
SELECT calendar.user_id, first_purchase_date, on_date, count(DISTINCT category_id)::INT AS categories,
       count(*) FILTER (event_type = 'view') > 0 AS viewed, count(*) FILTER (event_type = 'cart') > 0 AS carted,
       count(*) FILTER (event_type = 'favorite') > 0 AS marked, count(*) FILTER (event_type = 'purchase') > 0 AS bought
FROM calendar LEFT JOIN timed_events ON calendar.user_id = timed_events.user_id AND event_ts::DATE = on_date
GROUP BY 1, 2, 3

-- uses: timed_events
WITH typed AS (
    SELECT * EXCLUDE (event_type), unnest([event_type, '*']) AS event_type FROM timed_events
), users AS (
    SELECT event_type, count(*) AS user_events, count(DISTINCT product_id) AS user_products,
           count(DISTINCT category_id) AS user_categories, count(DISTINCT date_trunc('hour', event_ts)) AS user_hours
    FROM typed GROUP BY event_type, user_id
), measured AS (
    SELECT measure_name, event_type, x
    FROM users UNPIVOT (x FOR measure_name IN (user_events, user_products, user_categories, user_hours))
    UNION ALL
    SELECT 'product_events', event_type, count(*) FROM typed GROUP BY event_type, product_id
), ranged AS (
    SELECT *, min(x) OVER measure AS low, max(x) OVER measure - min(x) OVER measure AS width
    FROM measured WINDOW measure AS (PARTITION BY measure_name, event_type)
), placed AS (
    SELECT *, CASE WHEN width = 0 THEN 0 ELSE least(29, 30 * (x - low) // width) END AS place FROM ranged
)
SELECT measure_name, event_type, bin_no::INT AS bin_no, low + bin_no * width / 30 AS lower_edge,
       count(*) FILTER (place = bin_no) AS entities, avg((place = bin_no)::INT) AS probability
FROM placed, range(30) bins(bin_no)
GROUP BY measure_name, event_type, bin_no, low, width

-- uses: ad_traffic_extract
WITH zoned AS (
  SELECT *, timezone(time_zone, timezone('UTC', local_time - INTERVAL 8 HOUR)) AS clock
  FROM ad_traffic_extract, (VALUES ('Asia/Taipei'), ('America/New_York')) AS zones (time_zone)),
counted AS (SELECT *, count(*) OVER (PARTITION BY shop_id, time_zone, clock::DATE, hour(clock)) AS in_hour FROM zoned)
SELECT shop_id, time_zone, clock::DATE AS local_date, count(*) AS hits, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (hit_type = 'transaction') AS purchases,
       count(DISTINCT user_id) FILTER (hit_type = 'transaction') AS buyers,
       coalesce(sum(purchase_value) FILTER (hit_type = 'transaction'), 0) AS revenue,
       first(hour(clock) ORDER BY in_hour DESC, hour(clock))::INT AS peak_hour
FROM counted GROUP BY ALL

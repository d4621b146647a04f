-- uses: ad_traffic_extract
WITH tested AS (
    SELECT shop_id, industry_id, view_hour::INT AS view_hour, (hour(local_time) = view_hour)::INT AS in_hour
    FROM ad_traffic_extract, range(24) hours(view_hour)
)
SELECT shop_id, view_hour, shop_share, industry_share, shop_share - industry_share AS difference
FROM (SELECT shop_id, industry_id, view_hour, avg(in_hour) AS shop_share FROM tested GROUP BY ALL)
JOIN (SELECT industry_id, view_hour, avg(in_hour) AS industry_share FROM tested GROUP BY ALL) USING (industry_id, view_hour)

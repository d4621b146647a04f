-- uses: ad_traffic_extract
WITH tested AS (
    SELECT shop_id, industry_id, view_hour::INT AS view_hour, purchase_value, (hour(local_time) = view_hour)::INT AS in_hour
    FROM ad_traffic_extract, range(24) hours(view_hour)
    WHERE hit_type = 'transaction' AND purchase_value IS NOT NULL
)
SELECT shop_id, view_hour, shop_share, industry_share, shop_share - industry_share AS difference
FROM (SELECT shop_id, industry_id, view_hour, weighted_avg(in_hour, purchase_value) AS shop_share FROM tested GROUP BY 1, 2, 3)
JOIN (SELECT industry_id, view_hour, weighted_avg(in_hour, purchase_value) AS industry_share FROM tested GROUP BY 1, 2)
    USING (industry_id, view_hour)

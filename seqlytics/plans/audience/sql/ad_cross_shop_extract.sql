-- uses: ad_traffic_extract
SELECT DISTINCT user_id, local_time, local_time::DATE AS view_date, month(local_time)::INT AS view_month,
       day(local_time)::INT AS view_day, (dayofweek(local_time) + 1)::INT AS view_weekday, hour(local_time)::INT AS view_hour,
       hit_type, shop_id, industry_id, page_url,
       CASE WHEN contains(page_url, 'utm_source=ownads') THEN 'ownads'
            WHEN contains(page_url, 'utm_source=') AND NOT contains(page_url, 'ownads') THEN 'other_ad'
            ELSE 'organic' END AS referrer,
       device_class, purchase_value, num_items
FROM ad_traffic_extract
WHERE user_id IN (SELECT user_id FROM ad_tags WHERE advertiser = '1253') AND shop_id IN (SELECT ec_id FROM shop_industries)

-- uses: ad_traffic_extract
WITH levels AS (
    SELECT shop_id, industry_id, count(*) AS visits, count(paid) AS order_count, coalesce(sum(paid), 0) AS revenue,
           avg(paid) AS order_value,
           order_count / nullif(count(DISTINCT user_id) FILTER (paid IS NOT NULL), 0) AS orders_per_buyer,
           100 * order_count / visits AS conversion_pct
    FROM (SELECT *, CASE WHEN hit_type = 'transaction' THEN purchase_value END AS paid FROM ad_traffic_extract)
    GROUP BY industry_id, ROLLUP (shop_id)
)
SELECT shop.*, whole.visits AS industry_visits, whole.order_count AS industry_order_count, whole.revenue AS industry_revenue,
       whole.order_value AS industry_order_value, whole.orders_per_buyer AS industry_orders_per_buyer,
       whole.conversion_pct AS industry_conversion_pct
FROM levels shop JOIN levels whole USING (industry_id)
WHERE shop.shop_id IS NOT NULL AND whole.shop_id IS NULL

-- uses: audience_labels
SELECT shop_id, user_group, count(DISTINCT user_id) AS users, count(*) FILTER (is_order) AS order_count,
       avg(purchase_value) FILTER (is_order) AS order_value
FROM (SELECT *, purchase_value / num_items AS price, hit_type = 'transaction' AND price > 50 AND price < 10000 AS is_order
      FROM ad_traffic_extract)
JOIN audience_labels USING (shop_id, user_id)
GROUP BY 1, 2

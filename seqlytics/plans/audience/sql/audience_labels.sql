-- uses: ad_traffic_extract
WITH users AS (
    SELECT shop_id, user_id, count(*) AS visits, count(*) FILTER (hit_type = 'transaction') AS purchases,
           round(coalesce(sum(purchase_value), 0), 2) AS spend
    FROM ad_traffic_extract GROUP BY 1, 2
), cuts AS (
    SELECT shop_id, list(visits ORDER BY visits DESC)[count(*) // 2 + 1] AS visit_cut,
           list(purchases ORDER BY purchases DESC)[count(*) // 2 + 1] AS purchase_cut,
           list(spend ORDER BY spend DESC)[count(*) FILTER (spend > 0) // 5 + 1] AS spend_cut
    FROM users GROUP BY shop_id
)
SELECT users.*, 2 * (purchases <= purchase_cut)::INT + (visits <= visit_cut)::INT AS user_group, spend > spend_cut AS vip
FROM users JOIN cuts USING (shop_id)

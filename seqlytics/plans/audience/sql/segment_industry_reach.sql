-- uses: audience_labels
WITH reach AS (
    SELECT user_group, industry_id, count(DISTINCT user_id) AS users,
           100 * users / sum(users) OVER (PARTITION BY user_group) AS share_pct
    FROM ad_traffic_extract t JOIN audience_labels l USING (user_id)
    WHERE l.shop_id = 1253 AND t.shop_id <> 1253 GROUP BY 1, 2
)
SELECT reach.*, 100 * share_pct * weight / nullif(sum(share_pct * weight) OVER (PARTITION BY user_group), 0) AS weighted_pct
FROM reach LEFT JOIN (SELECT industry_id, max(industry_weight) AS weight FROM shop_industries GROUP BY 1) USING (industry_id)

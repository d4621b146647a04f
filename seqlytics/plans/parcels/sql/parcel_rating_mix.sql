-- uses: delivered_orders
SELECT review_score, factor, factor_level, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY review_score, factor) AS share
FROM (SELECT review_score, unnest(['lead_bucket', 'item_lines']) AS factor,
             unnest([lead_bucket, item_lines::VARCHAR]) AS factor_level
      FROM delivered_orders)
GROUP BY 1, 2, 3

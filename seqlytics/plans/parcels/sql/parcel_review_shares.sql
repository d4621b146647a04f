-- uses: delivered_orders
WITH moments AS (
    SELECT review_score, unnest(['paid', 'signed']) AS event, unnest([paid_at, signed_at]) AS t FROM delivered_orders
), levels AS (
    SELECT review_score, 'lead_bucket' AS factor, lead_bucket AS factor_level FROM delivered_orders
    UNION ALL
    SELECT review_score, 'quantity',
           CASE WHEN quantity > 2000 THEN '2000+' WHEN quantity > 1000 THEN '1001-2000' WHEN quantity > 500 THEN '501-1000'
                WHEN quantity > 200 THEN '201-500' WHEN quantity > 100 THEN '101-200' WHEN quantity > 50 THEN '51-100'
                WHEN quantity > 20 THEN '21-50' WHEN quantity > 15 THEN '16-20' ELSE quantity::VARCHAR END
    FROM delivered_orders
    UNION ALL SELECT review_score, event || '_month', month(t)::VARCHAR FROM moments
    UNION ALL SELECT review_score, event || '_weekday', isodow(t)::VARCHAR FROM moments
    UNION ALL SELECT review_score, event || '_third', ['begin', 'mid', 'bottom', 'bottom'][(day(t) + 9) // 10] FROM moments
    UNION ALL
    SELECT review_score, event || '_daypart', ['midnight', 'morning', 'afternoon', 'evening'][hour(t) // 6 + 1] FROM moments
)
SELECT factor, factor_level, review_score, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY factor, factor_level) AS share
FROM levels GROUP BY 1, 2, 3

-- uses: shop_behaviour_before_purchase
WITH numbers AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, first_seen, last_seen, first_purchase))::DOUBLE
    FROM shop_behaviour_before_purchase
), cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (user_id))))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS users,
       CASE WHEN isfinite(corr(a.x, b.x)) AND abs(corr(a.x, b.x)) >= 1e-12 THEN corr(a.x, b.x) ELSE 0 END AS correlation
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.measure < b.measure
GROUP BY 1, 2

-- uses: steps_in_span
WITH marks AS (
    SELECT order_id, review_score, least(1000 * elapsed // span + 1, 1000)::INT AS first_bin,
           last(step_action ORDER BY elapsed, step_action) AS state
    FROM steps_in_span WHERE consigned GROUP BY 1, 2, 3 HAVING state NOT IN ('FAILURE', 'TRADE_SUCCESS')
    UNION
    SELECT order_id, review_score, 0, 'ORDERED' FROM steps_in_span WHERE consigned
)
SELECT order_id, review_score, first_bin,
       lead(first_bin - 1, 1, 1000) OVER (PARTITION BY order_id ORDER BY first_bin) AS last_bin, state
FROM (FROM marks QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY first_bin))

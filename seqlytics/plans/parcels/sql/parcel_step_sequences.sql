-- uses: paid_orders, delivery_steps
SELECT order_id, review_score, count(*)::INT AS step_count, list(step_action ORDER BY step_at, step_action) AS states
FROM paid_orders JOIN delivery_steps USING (order_id)
WHERE review_score IS NOT NULL GROUP BY 1, 2
HAVING bool_or(step_action = 'CONSIGN') AND bool_or(step_action = 'SIGNED')

-- uses: delivered_orders
SELECT order_id, review_score, lead_days, step_action, date_diff('second', paid_at, step_at) AS elapsed,
       date_diff('second', paid_at, signed_at) AS span,
       order_id IN (SELECT order_id FROM delivery_steps WHERE step_action = 'CONSIGN') AS consigned
FROM delivered_orders JOIN delivery_steps USING (order_id)
WHERE signed_at > paid_at AND step_at BETWEEN paid_at AND signed_at

-- uses: paid_orders, delivery_steps
SELECT order_id, review_score, paid_at, signed_at, (date_diff('second', paid_at, signed_at) // 86400)::INT AS lead_days,
       CASE WHEN lead_days >= 10 THEN '10+' ELSE lead_days::VARCHAR END AS lead_bucket, len(entries) AS item_lines,
       coalesce(list_sum([entry[2]::BIGINT FOR entry IN entries]), 0)::BIGINT AS quantity,
       coalesce(list_sum([entry[3]::DOUBLE FOR entry IN entries]), 0) AS amount
FROM paid_orders
JOIN (SELECT order_id, max(step_at) AS signed_at FROM delivery_steps WHERE step_action = 'SIGNED' GROUP BY 1) USING (order_id)
WHERE review_score IS NOT NULL AND signed_at >= paid_at

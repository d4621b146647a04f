-- uses: purchases_by_shift
SELECT stage, shift_no, user_id, count(*) AS order_count, sum(purchase_value) / sum(num_items) AS item_value,
       sum(purchase_value) / count(*) AS order_value,
       CASE WHEN item_value <= 500 THEN 'item_low' ELSE 'item_high' END AS item_label,
       CASE WHEN order_value <= 1000 THEN 'order_low' ELSE 'order_high' END AS order_label,
       count(*) > 1 AS frequent, (max(last_day) - max(local_time::DATE))::INT AS recency_days
FROM purchases_by_shift GROUP BY 1, 2, 3

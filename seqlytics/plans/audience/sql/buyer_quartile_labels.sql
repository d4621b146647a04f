-- uses: numeric_purchases
WITH paid AS (
    SELECT DISTINCT * EXCLUDE (shard_date) FROM numeric_purchases WHERE is_paid
), buyers AS (
    SELECT user_id, sum(purchase_value) / sum(num_items) AS item_value, sum(purchase_value) / count(*) AS order_value,
           count(*) / (SELECT count(DISTINCT date_trunc('month', purchase_time)) FROM paid) AS monthly,
           floor(epoch(TIMESTAMP '2020-04-01' - max(purchase_time)) / 86400)::INT AS recency_days
    FROM paid GROUP BY user_id
), cuts AS (
    SELECT quantile_cont(item_value, [0.25, 0.5, 0.75]) AS item_cuts, quantile_cont(order_value, [0.25, 0.5, 0.75]) AS order_cuts
    FROM buyers
)
SELECT user_id, item_value, order_value,
       (1 + len([cut FOR cut IN item_cuts IF cut < item_value * (1 - 1e-14)]))::INT AS item_quartile,
       (1 + len([cut FOR cut IN order_cuts IF cut < order_value * (1 - 1e-14)]))::INT AS order_quartile,
       CASE WHEN monthly < 1 THEN 0 WHEN monthly < 2 THEN 1 WHEN monthly < 4 THEN 2 ELSE 3 END AS frequency_class, recency_days
FROM buyers, cuts

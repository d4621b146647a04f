-- uses: numeric_purchases
WITH sums AS (
    SELECT ec_id, user_id, sum(purchase_value)::DECIMAL(28, 2) AS cents,
           sum(cents) OVER (PARTITION BY ec_id ORDER BY cents, user_id) AS running, sum(cents) OVER (PARTITION BY ec_id) AS total
    FROM (SELECT DISTINCT * EXCLUDE (shard_date) FROM numeric_purchases WHERE is_paid) GROUP BY 1, 2
)
SELECT ec_id, user_id, cents::DOUBLE AS spend, running::DOUBLE AS running_spend,
       100 * running / nullif(total, 0) AS running_pct, 5 * running >= 4 * total AS vip
FROM sums

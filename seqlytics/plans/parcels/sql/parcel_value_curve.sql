-- uses: delivered_orders
SELECT order_id, review_score, amount, row_number() OVER falling AS value_rank,
       amount / nullif(sum(amount) OVER rating, 0) AS share,
       sum(amount) OVER falling / nullif(sum(amount) OVER rating, 0) AS running_share
FROM (SELECT order_id, review_score, round(amount, 2) AS amount FROM delivered_orders)
WINDOW rating AS (PARTITION BY review_score), falling AS (PARTITION BY review_score ORDER BY amount DESC, order_id)

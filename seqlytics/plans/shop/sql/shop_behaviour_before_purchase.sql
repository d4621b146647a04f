-- uses: timed_events
WITH marked AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price ELSE 0 END AS price),
           min(event_ts) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id) AS first_purchase
    FROM timed_events
), users AS (
    SELECT user_id, first_purchase, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
           count(DISTINCT date_trunc('hour', event_ts)) FILTER (coalesce(event_ts <= first_purchase, true)) AS active_hours
    FROM marked GROUP BY user_id, first_purchase
), by_type AS (
    SELECT user_id, event_type, count(*) AS events, count(DISTINCT product_id) AS products,
           count(DISTINCT category_id) AS categories, sum(price) AS total,
           list_sum([pair.price FOR pair IN list(DISTINCT {'id': product_id, 'price': price})]) AS product_value,
           list_sum([pair.price FOR pair IN list(DISTINCT {'id': category_id, 'price': price})]) AS category_value
    FROM marked WHERE event_type = 'purchase' OR coalesce(event_ts <= first_purchase, true)
    GROUP BY user_id, event_type
)
SELECT users.user_id,
       coalesce(views.events, 0) AS view_count,
       coalesce(views.products, 0) AS view_products,
       coalesce(views.categories, 0) AS view_categories,
       coalesce(views.total, 0) AS view_value,
       coalesce(views.product_value, 0) AS view_product_value,
       coalesce(views.category_value, 0) AS view_category_value,
       coalesce(carts.events, 0) AS cart_count,
       coalesce(carts.products, 0) AS cart_products,
       coalesce(carts.categories, 0) AS cart_categories,
       coalesce(carts.total, 0) AS cart_value,
       coalesce(carts.product_value, 0) AS cart_product_value,
       coalesce(carts.category_value, 0) AS cart_category_value,
       coalesce(removes.events, 0) AS remove_count,
       coalesce(removes.products, 0) AS remove_products,
       coalesce(removes.categories, 0) AS remove_categories,
       coalesce(removes.total, 0) AS remove_value,
       coalesce(removes.product_value, 0) AS remove_product_value,
       coalesce(removes.category_value, 0) AS remove_category_value,
       coalesce(buys.events, 0) AS purchases, coalesce(buys.products, 0) AS purchase_products,
       coalesce(buys.total, 0) AS purchase_value, first_seen, last_seen, first_purchase, active_hours,
       epoch(last_seen - first_seen) / 3600 AS total_hours, epoch(first_purchase - first_seen) / 3600 AS hours_to_purchase
FROM users
LEFT JOIN by_type views ON views.user_id = users.user_id AND views.event_type = 'view'
LEFT JOIN by_type carts ON carts.user_id = users.user_id AND carts.event_type = 'cart'
LEFT JOIN by_type removes ON removes.user_id = users.user_id AND removes.event_type = 'remove_from_cart'
LEFT JOIN by_type buys ON buys.user_id = users.user_id AND buys.event_type = 'purchase'

WITH numbers AS (
    SELECT * EXCLUDE (num_items), num_items AS items_text,
           CASE WHEN regexp_full_match(items_text, '\d+(\.\d+)?') THEN items_text::DOUBLE END AS items
    FROM ad_purchases WHERE user_id IS NOT NULL
)
SELECT * EXCLUDE (items), items AS num_items,
       currency IN ('TWD', 'NTD') AND isfinite(purchase_value) AND purchase_value > 0 AS is_paid
FROM numbers WHERE items > 0 AND isfinite(items)

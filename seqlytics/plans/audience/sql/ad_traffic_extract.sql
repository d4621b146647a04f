-- uses: page_tags, numeric_purchases
SELECT DISTINCT t.user_id, t.session_id, local_time, hit_type, shop_id, industry_id, page_url,
       coalesce(nullif(regexp_extract(user_agent, '^(pc|tablet|mobile):', 1), ''), 'unknown') AS device_class,
       purchase_value, num_items
FROM page_tags t
LEFT JOIN numeric_purchases p ON p.session_id = t.session_id AND purchase_time = start_time AND is_paid
WHERE t.user_id NOT IN (
    SELECT user_id FROM ad_tags GROUP BY user_id
    HAVING count(*) FILTER (contains(user_agent, 'safari')) = 1 OR bool_or(split_part(user_agent, ':', 1) = 'bot')
)

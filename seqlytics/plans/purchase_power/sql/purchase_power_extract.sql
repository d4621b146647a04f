-- uses: page_tags, numeric_purchases
SELECT DISTINCT t.user_id, local_time, hit_type, shop_id, industry_id, page_url, page_key,
       CASE WHEN isfinite(purchase_value) THEN purchase_value END AS purchase_value, num_items, content_ids, currency
FROM page_tags t JOIN numeric_purchases p ON p.session_id = t.session_id AND purchase_time = start_time
WHERE shop_id NOT IN (1604, 100, 155, 292, 387, 708, 787, 824, 1201, 1202, 1204, 1213, 1305, 1497, 1538, 1555)
  AND t.user_id IN (
      SELECT user_id FROM ad_tags WHERE shard_date BETWEEN '20200101' AND '20200331' GROUP BY user_id
      HAVING bool_or(advertiser = '1604') AND count(*) FILTER (contains(user_agent, 'safari')) <> 1
         AND count(*) FILTER (split_part(user_agent, ':', 1) = 'bot') = 0
  )

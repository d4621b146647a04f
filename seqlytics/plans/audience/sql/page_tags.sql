-- uses: ad_tags
SELECT ad_tags.*, start_time + INTERVAL 8 HOUR AS local_time, coalesce(industry_id, 0) AS industry_id
FROM ad_tags LEFT JOIN shop_industries ON ec_id = shop_id
WHERE hit_type IN ('track', 'transaction') AND NOT contains(user_agent, 'bot') AND shop_id < 5000
  AND shard_date = strftime(start_time, '%Y%m%d')

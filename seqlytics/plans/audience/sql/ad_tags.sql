SELECT * EXCLUDE (item), item.advertiser AS advertiser,
       CASE WHEN regexp_full_match(item.advertiser, '\d+') THEN TRY_CAST(item.advertiser AS BIGINT) END AS shop_id
FROM (SELECT * EXCLUDE (ad_items), unnest(ad_items) AS item FROM ad_log)
WHERE user_id IS NOT NULL

SELECT shard_date, count(*) AS hits, coalesce(sum(len(ad_items)), 0)::BIGINT AS tags,
       count(*) FILTER (strftime(start_time, '%Y%m%d') <> shard_date) AS late_hits, count(DISTINCT user_id) AS users
FROM ad_log GROUP BY shard_date

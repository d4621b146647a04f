-- uses: ad_traffic_extract
WITH counted AS (
    SELECT shop_id, kind, count(*) FILTER (kind IN ('all', hit_type)) AS hits
    FROM ad_traffic_extract, (VALUES ('track'), ('transaction'), ('all')) kinds(kind) GROUP BY shop_id, kind, user_id
)
SELECT DISTINCT shop_id, kind AS hit_type, hits, count(*) OVER (PARTITION BY shop_id, kind, hits) AS users,
       100 * cume_dist() OVER (PARTITION BY shop_id, kind ORDER BY hits DESC) AS at_least_pct
FROM counted

-- uses: audience_labels
WITH counts AS (
    SELECT t.shop_id, count(*) AS baseline, count(user_group) AS audience,
           count(*) FILTER (user_group = 0) AS group_0, count(*) FILTER (user_group = 1) AS group_1,
           count(*) FILTER (user_group = 2) AS group_2, count(*) FILTER (user_group = 3) AS group_3,
           count(*) FILTER (vip) AS vips, count(*) FILTER (NOT vip) AS non_vips
    FROM ad_traffic_extract t LEFT JOIN audience_labels l ON l.user_id = t.user_id AND l.shop_id = 1253
    WHERE t.shop_id <> 1253 GROUP BY 1
), percents AS (
    SELECT shop_id, 100 * COLUMNS(* EXCLUDE (shop_id)) / greatest(sum(COLUMNS(* EXCLUDE (shop_id))) OVER (), 1) FROM counts
)
SELECT shop_id, baseline AS baseline_pct, audience - baseline AS diff_all, group_0 - baseline AS diff_group_0,
       group_1 - baseline AS diff_group_1, group_2 - baseline AS diff_group_2, group_3 - baseline AS diff_group_3,
       vips - baseline AS diff_vip, non_vips - baseline AS diff_non_vip
FROM percents WHERE greatest(baseline, audience, group_0, group_1, group_2, group_3, vips, non_vips) >= 1
ORDER BY round(abs(diff_all), 10) DESC, shop_id LIMIT 20

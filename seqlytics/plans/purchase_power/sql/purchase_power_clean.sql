-- uses: purchase_power_extract
WITH repaired AS (
    SELECT user_id, local_time, shop_id, industry_id,
           CASE WHEN purchase_value / num_items < 1 THEN coalesce(len(string_split(content_ids, ',')), 1)
                ELSE num_items END AS items,
           CASE WHEN purchase_value / items < 1 THEN items ELSE purchase_value END AS given
    FROM purchase_power_extract
    WHERE currency IN ('TWD', 'NTD') AND shop_id <> 1590
      AND (hit_type = 'transaction' OR contains(page_key, 'trans') OR regexp_matches(page_url,
           'oid=|sucess|[Cc]omplete|[Ff]inish|[Oo]rder|[Pp]ayment|[Tt]hank|[Ss]uccess|[Tt]rans|[Rr]esult|[Pp]urchase|[Dd]eal'))
), filled AS (
    SELECT *, sum(given) OVER shop / sum(items) FILTER (given IS NOT NULL) OVER shop AS shop_price,
           sum(given) OVER industry / sum(items) FILTER (given IS NOT NULL) OVER industry AS industry_price,
           coalesce(given, items * shop_price, items * industry_price, 1) AS purchase_value
    FROM repaired WINDOW shop AS (PARTITION BY shop_id), industry AS (PARTITION BY industry_id)
)
SELECT user_id, local_time, shop_id, industry_id, purchase_value, items AS num_items,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN shop_price IS NOT NULL THEN 'shop'
            WHEN industry_price IS NOT NULL THEN 'industry' ELSE 'constant' END AS value_source
FROM filled
QUALIFY sum(purchase_value) OVER (PARTITION BY shop_id) / sum(items) OVER (PARTITION BY shop_id) >= 50

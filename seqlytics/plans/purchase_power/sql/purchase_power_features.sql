-- uses: purchase_power_shift_labels
WITH held AS (
    SELECT stage, unnest([item_label, order_label]) AS power_label, user_id, shift_no
    FROM purchase_power_shift_labels WHERE stage <> 'target'
), places AS (
    SELECT stage, user_id, shift_no, unnest(['shop_' || shop_id, 'industry_' || industry_id]) AS feature FROM purchases_by_shift
)
SELECT stage, power_label, user_id, 'shift_' || shift_no AS feature, 1 AS feature_value FROM held
UNION ALL
SELECT stage, power_label, user_id, feature, count(DISTINCT places.shift_no)::INT
FROM held JOIN places USING (stage, user_id) GROUP BY 1, 2, 3, 4

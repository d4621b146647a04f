-- uses: purchase_power_clean
WITH periods AS (
    SELECT stage, i::INT AS shift_no, anchor - 14 * i::INT AS last_day, anchor - 14 * i::INT - 30 AS first_day
    FROM (VALUES ('train', DATE '2020-01-31'), ('predict', DATE '2020-02-29')) anchors(stage, anchor), range(10) shifts(i)
    UNION ALL
    SELECT 'target', 0, DATE '2020-02-29', DATE '2020-02-01'
)
SELECT * FROM purchase_power_clean JOIN periods ON local_time::DATE BETWEEN first_day AND last_day

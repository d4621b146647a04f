-- uses: purchase_power_features
SELECT stage, power_label, user_id, COLUMNS('shift_')::INT
FROM (SELECT * EXCLUDE (feature_value) FROM purchase_power_features)
PIVOT (count(*) FOR feature IN (shift_0, shift_1, shift_2, shift_3, shift_4, shift_5, shift_6, shift_7, shift_8, shift_9))

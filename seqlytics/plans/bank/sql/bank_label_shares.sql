-- uses: bank_transaction_features
SELECT risk_label, feature, feature_level, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY risk_label, feature) AS share
FROM (SELECT risk_label, COLUMNS(['is_weekend', 'period_of_day', 'location_class', 'action_class', 'cash_flow'])::VARCHAR
      FROM bank_transaction_features)
UNPIVOT (feature_level FOR feature IN (is_weekend, period_of_day, location_class, action_class, cash_flow))
GROUP BY 1, 2, 3

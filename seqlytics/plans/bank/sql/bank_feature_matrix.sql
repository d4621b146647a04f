-- uses: bank_transaction_features
SELECT * EXCLUDE (period_of_day, location_class, action_class),
       (period_of_day = 0)::INT AS period_of_day_0,
       (period_of_day = 1)::INT AS period_of_day_1,
       (period_of_day = 2)::INT AS period_of_day_2,
       (location_class = 'online')::INT AS location_class_online,
       (location_class = 'branch')::INT AS location_class_branch,
       (location_class = 'mart')::INT AS location_class_mart,
       (location_class = 'mall')::INT AS location_class_mall,
       (location_class = 'metro')::INT AS location_class_metro,
       (location_class = 'hospital')::INT AS location_class_hospital,
       (location_class = 'campus')::INT AS location_class_campus,
       (location_class = 'unknown')::INT AS location_class_unknown,
       (action_class = 'bill')::INT AS action_class_bill,
       (action_class = 'transfer')::INT AS action_class_transfer,
       (action_class = 'subscription')::INT AS action_class_subscription,
       (action_class = 'withdrawal')::INT AS action_class_withdrawal,
       (action_class = 'inquiry')::INT AS action_class_inquiry,
       (action_class = 'deposit')::INT AS action_class_deposit
FROM bank_transaction_features

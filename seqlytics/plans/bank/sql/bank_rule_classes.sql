-- uses: bank_journey_extract
SELECT actor_id, action_time, risk_label,
       coalesce(action_type, 'unknown') || ' ' || coalesce(txn_type_desc, 'unknown') AS action_text,
       coalesce(twd_amt, 0) AS amount,
       list_position([
         regexp_matches(action_text, 'utility|card bill') AND amount > 0,
         'transfer' IN action_text AND 'deposit' IN action_text AND amount > 0,
         regexp_matches(action_text, 'interbank|own bank') AND amount > 0,
         'subscription' IN action_text,
         'withdrawal' IN action_text AND 'foreign' IN action_text AND amount > 0,
         'withdrawal' IN action_text AND amount > 0,
         'deposit' IN action_text AND 'cash' IN action_text,
         regexp_matches(action_text, 'online|auction'),
         'inquiry' IN action_text AND NOT regexp_matches(action_text, 'deposit|card'),
         'inquiry' IN action_text AND 'deposit' IN action_text,
         action_text = 'unknown unknown' AND amount > 0,
         action_text = 'PINCHG unknown'], true) AS rule_no,
       coalesce(['bill_payment', 'savings_transfer', 'personal_transfer', 'subscription', 'foreign_withdrawal',
                 'local_withdrawal', 'cash_deposit', 'online_purchase', 'other_inquiry', 'deposit_inquiry',
                 'unknown_paid', 'pin_change'][rule_no], 'unclassified') AS action_class
FROM bank_journey_extract
WHERE action_sponsor = 'self' AND customer_class_code = 'I' AND risk_label BETWEEN 0 AND 2

-- uses: journey_attributes
SELECT DISTINCT actor_id, event_name, j.yyyymm AS behavior_yyyymm, action_sponsor, action_time, action_type,
       holder.acct_nbr, twd_amt, txn_currency_code, txn_type_desc, atm_location, target_acct_nbr, target_bank_code,
       holder.customer_id, holder.customer_class_code, holder.start_ym, holder.risk_label,
       receiver.customer_id AS target_customer_id
FROM journey_attributes j
JOIN bank_accounts holder ON holder.acct_nbr = j.object_id AND holder.yyyymm = '202001'
LEFT JOIN bank_accounts receiver ON receiver.acct_nbr = j.target_acct_nbr AND receiver.yyyymm = '202001'
WHERE event_name IN ('atm_transaction', 'myatm_transaction', 'mybank_transaction') AND j.yyyymm BETWEEN '201910' AND '201912'

-- uses: bank_journey_extract
WITH own AS (
    SELECT *, coalesce(twd_amt, 0) AS amount, epoch_ms((action_time + 8 * 3600) * 1000) AS local_time,
           concat_ws(' ', action_type, txn_type_desc) AS action_text
    FROM bank_journey_extract
    WHERE action_sponsor = 'self' AND customer_class_code = 'I' AND risk_label BETWEEN 0 AND 2
)
SELECT actor_id, action_time, risk_label, amount,
       coalesce((amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0), 0) AS amount_scaled,
       (target_bank_code IS DISTINCT FROM '013')::INT AS is_cross_bank,
       (coalesce(target_customer_id, 'unknown') = actor_id AND coalesce(target_acct_nbr, 'unknown') <> acct_nbr)::INT
           AS is_self_transfer,
       (coalesce(txn_currency_code, 'unknown') NOT IN ('TWD', 'unknown'))::INT AS is_exchange,
       (isodow(local_time) > 5)::INT AS is_weekend,
       ((hour(local_time) + 23) % 24 // 6)::INT AS period_of_day,
       CASE WHEN atm_location IS NULL AND event_name <> 'atm_transaction' THEN 'online'
            ELSE coalesce([place FOR place IN ['branch', 'mart', 'mall', 'metro', 'hospital', 'campus', 'unknown']
                           IF contains(coalesce(atm_location, 'unknown'), place)][1], 'other') END AS location_class,
       coalesce([kind FOR kind IN ['bill', 'transfer', 'subscription', 'withdrawal', 'inquiry', 'deposit']
                 IF contains(action_text, kind)][1], 'other') AS action_class,
       CASE WHEN action_class = 'inquiry' AND amount = 0 THEN 0
            WHEN amount > 0 AND NOT contains(action_text, 'deposit') THEN -1 ELSE 1 END AS cash_flow
FROM own

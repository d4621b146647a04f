-- uses: bank_journey_extract
WITH steps AS (
    SELECT *, coalesce(twd_amt, 0) AS amount, nullif(amount, 0) AS cash_amount,
           coalesce(action_time - lag(action_time) OVER (PARTITION BY actor_id ORDER BY action_time, amount), 0) / 86400 AS gap,
           CASE WHEN amount <> 0 THEN gap END AS cash_gap, CASE WHEN amount = 0 THEN gap END AS zero_gap
    FROM bank_journey_extract WHERE customer_class_code = 'I' AND risk_label BETWEEN 0 AND 2
), actors AS (
    SELECT actor_id, max(risk_label) AS actor_label,
           avg(amount) AS amount_mean, stddev_pop(amount) / nullif(amount_mean, 0) AS amount_cv,
           avg(cash_amount) AS cash_amount_mean, stddev_samp(cash_amount) / nullif(cash_amount_mean, 0) AS cash_amount_cv,
           avg(gap) AS gap_mean, stddev_samp(gap) / nullif(gap_mean, 0) AS gap_cv,
           avg(cash_gap) AS cash_gap_mean, stddev_samp(cash_gap) / nullif(cash_gap_mean, 0) AS cash_gap_cv,
           avg(zero_gap) AS zero_gap_mean, stddev_samp(zero_gap) / nullif(zero_gap_mean, 0) AS zero_gap_cv,
           count(*) FILTER (action_sponsor = 'self') * count(*) FILTER (action_sponsor = 'others') AS sponsor_product,
           count(*) FILTER (target_bank_code = '013') * count(*) FILTER (target_bank_code IS DISTINCT FROM '013')
               AS cross_bank_product,
           count(DISTINCT [txn_currency_code]) AS currencies, count(DISTINCT [atm_location]) AS locations,
           count(DISTINCT [target_acct_nbr]) AS targets, count(DISTINCT acct_nbr) AS accounts,
           count(DISTINCT event_name) AS event_kinds,
           count(*) FILTER (target_customer_id = actor_id AND target_acct_nbr <> acct_nbr) AS self_transfers,
           avg((amount < 1000)::INT) FILTER (amount > 0) AS small_ratio,
           avg((amount % 1000 <> 0)::INT) FILTER (amount > 0) AS odd_ratio
    FROM steps GROUP BY actor_id
)
SELECT actor_id, coalesce(COLUMNS(* EXCLUDE (actor_id)), 0) FROM actors

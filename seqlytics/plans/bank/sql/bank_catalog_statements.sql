-- uses: journey_attributes
WITH months AS (
    SELECT object_id AS acct_nbr, yyyymm, count(*) AS transactions, count(DISTINCT actor_id) AS actors,
           sum(coalesce(twd_amt, 0)) AS amount
    FROM (SELECT DISTINCT * FROM journey_attributes)
    WHERE event_name IN ('atm_transaction', 'myatm_transaction', 'mybank_transaction')
    GROUP BY ALL
),
latest AS (
    SELECT acct_nbr, count(DISTINCT customer_id) AS holders, max(risk_label) AS risk_label
    FROM (SELECT * FROM bank_accounts QUALIFY yyyymm = max(yyyymm) OVER (PARTITION BY acct_nbr))
    GROUP BY acct_nbr
)
SELECT * FROM months JOIN latest USING (acct_nbr)

WITH parsed AS (
    SELECT *, CASE WHEN json_valid(attrs) THEN attrs END AS doc, doc ->> '$.action.twd_amt' AS amount_text FROM bank_journey
)
SELECT * EXCLUDE (doc, amount_text),
       CASE WHEN isfinite(TRY_CAST(amount_text AS DOUBLE))
             AND (json_type(doc, '$.action.twd_amt') <> 'VARCHAR' OR regexp_full_match(amount_text, '-?\d+(\.\d+)?'))
            THEN TRY_CAST(amount_text AS DOUBLE) END AS twd_amt,
       doc ->> '$.action.txn_currency_code' AS txn_currency_code, doc ->> '$.action.txn_type_desc' AS txn_type_desc,
       doc ->> '$.channel.atm_location' AS atm_location, doc ->> '$.channel.loc_type_town' AS town,
       doc ->> '$.object.target_acct_nbr' AS target_acct_nbr, doc ->> '$.object.target_bank_code' AS target_bank_code,
       doc ->> '$.object.merchant_name' AS merchant_name, doc ->> '$.object.merchant_flag' AS merchant_flag,
       doc ->> '$.object.consumption_category_desc' AS category
FROM parsed

-- uses: bank_transaction_features
WITH steps AS (
    SELECT *, row_number() OVER history AS step_no, coalesce(action_time - lag(action_time) OVER history, 0) AS gap,
           round_even(gap * 25 / 216, 0) / 10000 AS gap_days
    FROM bank_transaction_features WINDOW history AS (PARTITION BY actor_id ORDER BY action_time, amount, cash_flow)
)
SELECT actor_id, step_no, action_time, max(risk_label) OVER (PARTITION BY actor_id) AS actor_label, amount_scaled,
       cash_flow, gap_days,
       coalesce((gap_days - avg(gap_days) OVER ()) / nullif(stddev_pop(gap_days) OVER (), 0), 0) AS gap_scaled,
       count(*) FILTER (gap > 86400) OVER (PARTITION BY actor_id ORDER BY step_no) AS session_no
FROM steps

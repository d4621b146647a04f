-- uses: parcel_bin_count_sequences
WITH cells AS (
    SELECT review_score, bin_no::INT AS bin_no, states[bin_no] AS state, count(*) AS order_count,
           count(*) / sum(count(*)) OVER (PARTITION BY review_score, bin_no) AS share
    FROM parcel_bin_count_sequences, range(1, 21) bins(bin_no) GROUP BY review_score, bin_no, state
)
SELECT *, -sum(share * ln(share)) OVER (PARTITION BY review_score, bin_no) AS entropy,
       row_number() OVER (PARTITION BY review_score, bin_no ORDER BY order_count DESC, state) = 1 AS is_modal,
       sum(share) OVER (PARTITION BY review_score, state) AS mean_bins,
       (sum(order_count) OVER (PARTITION BY state))::BIGINT AS state_total
FROM cells

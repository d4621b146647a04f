-- uses: parcel_step_sequences
SELECT review_score, row_number() OVER (PARTITION BY review_score ORDER BY count(*) DESC, sequence_text)::INT AS route_rank,
       sequence_text, count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY review_score) AS share
FROM (SELECT review_score, array_to_string(states, '>') AS sequence_text FROM parcel_step_sequences)
GROUP BY review_score, sequence_text
QUALIFY route_rank <= 10

-- uses: parcel_step_sequences
SELECT from_state, to_state, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS rate
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM parcel_step_sequences)
GROUP BY 1, 2

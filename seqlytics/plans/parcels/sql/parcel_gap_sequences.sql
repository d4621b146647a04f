-- uses: steps_in_span
WITH events AS (
    SELECT order_id, review_score, span, 1 AS part, elapsed, step_action FROM steps_in_span
    UNION ALL
    SELECT DISTINCT order_id, review_score, span, 0, 0, 'ORDERED' FROM steps_in_span
), stretched AS (
    SELECT *, row_number() OVER delivery AS place,
           1 + coalesce(round_even(100 * (lead(elapsed) OVER delivery - elapsed) / span, 0), 0)::BIGINT AS times
    FROM events WINDOW delivery AS (PARTITION BY order_id ORDER BY part, elapsed, step_action)
)
SELECT order_id, review_score, flatten(list(repeat([step_action], times) ORDER BY place)) AS states
FROM stretched GROUP BY 1, 2

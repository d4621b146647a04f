-- uses: steps_in_span
WITH bins AS (
    SELECT order_id, review_score, lead_days, bin,
           count(*) FILTER (20 * elapsed >= bin * span AND (20 * elapsed < (bin + 1) * span OR bin = 19)) AS scans
    FROM steps_in_span, range(20) bins(bin) WHERE consigned GROUP BY 1, 2, 3, 4
)
SELECT order_id, review_score, lead_days, list(CASE WHEN scans >= 4 THEN '4+' ELSE scans::VARCHAR END ORDER BY bin) AS states
FROM bins GROUP BY 1, 2, 3

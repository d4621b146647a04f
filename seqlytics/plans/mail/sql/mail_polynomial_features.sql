WITH counts(row_id, open_flag, a, b, c) AS (
    SELECT row_id, open_flag, COLUMNS('^open_count')::DOUBLE FROM mail_sends
), cells AS (
    SELECT row_id, open_flag, unnest(range(10)) AS place, unnest([1, a, b, c, a * a, a * b, a * c, b * b, b * c, c * c]) AS term
    FROM counts
), fitted AS (
    SELECT place, avg(term) AS centre, coalesce(nullif(stddev_pop(term), 0), 1) AS unit
    FROM cells WHERE open_flag IS NOT NULL GROUP BY place
)
SELECT row_id, list(term ORDER BY place) AS terms,
       list((term - centre) / unit ORDER BY place) FILTER (centre IS NOT NULL) AS scaled
FROM cells LEFT JOIN fitted USING (place) GROUP BY row_id

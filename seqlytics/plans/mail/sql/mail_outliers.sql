WITH cells AS (
    SELECT *, quantile_cont(observed, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q
    FROM (SELECT row_id, subject_line_length, COLUMNS('_count_') FROM mail_sends)
    UNPIVOT (observed FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, column_name, observed, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
FROM cells WHERE observed < lower_fence OR observed > upper_fence

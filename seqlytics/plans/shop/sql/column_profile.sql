WITH texts AS (
    SELECT event_time, event_type, product_id::VARCHAR AS product_id, category_id::VARCHAR AS category_id,
           category_code, brand, TRY_CAST(price::VARCHAR AS DECIMAL(32, 2))::VARCHAR AS price,
           user_id::VARCHAR AS user_id, user_session
    FROM shop_events
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
), totals AS (
    SELECT column_name, avg((value_text IS NULL)::INT) AS null_fraction, count(DISTINCT value_text) AS distinct_values
    FROM cells GROUP BY column_name
), ranked AS (
    SELECT column_name, value_text, count(*) AS value_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank
    FROM cells WHERE value_text IS NOT NULL GROUP BY column_name, value_text
    QUALIFY value_rank <= 5
)
SELECT column_name, coalesce(value_rank, 1)::INT AS value_rank, null_fraction, distinct_values, value_text,
       coalesce(value_count, 0) AS value_count
FROM totals LEFT JOIN ranked USING (column_name)

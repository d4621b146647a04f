-- uses: dialysis_readings
WITH records AS (
    SELECT patient_id, session_date, second_of_day, machine.*,
           row_number() OVER (PARTITION BY patient_id ORDER BY session_date, second_of_day) AS place,
           (second_of_day - min(second_of_day) OVER (PARTITION BY patient_id, session_date)) // 1800 AS bucket_no
    FROM dialysis_readings WHERE feed = 'machine'
), cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw WHEN channel IN ('ufprofile', 'sodiumpfile') THEN 0 END AS x
    FROM records UNPIVOT INCLUDE NULLS (
        raw FOR channel IN (COLUMNS(* EXCLUDE (patient_id, session_date, second_of_day, place, bucket_no))))
), framed AS (
    SELECT *, max(place) FILTER (x IS NOT NULL) OVER earlier AS p0, last_value(x IGNORE NULLS) OVER earlier AS x0,
           min(place) FILTER (x IS NOT NULL) OVER later AS p1, last_value(x IGNORE NULLS) OVER later AS x1
    FROM cells
    WINDOW earlier AS (PARTITION BY patient_id, channel ORDER BY place),
           later AS (PARTITION BY patient_id, channel ORDER BY place DESC)
)
SELECT patient_id, session_date, bucket_no, channel, count(*) AS readings, min(second_of_day) AS first_second,
       avg(coalesce(x, x0 + (x1 - x0) * (place - p0) / (p1 - p0), x0)) AS mean_value
FROM framed GROUP BY 1, 2, 3, 4

-- uses: dialysis_integration
WITH from_session AS (
    SELECT patient_id, session_date, second_of_day, measure_second, systole, previous_systole, ufrate, effectivebf,
           coalesce(COLUMNS('_(mean|cv)$'),
                    arg_min(COLUMNS('_(mean|cv)$'), second_of_day) OVER (PARTITION BY patient_id, session_date))
    FROM dialysis_integration WHERE systole IS NOT NULL AND previous_systole IS NOT NULL
), from_patient AS (
    SELECT * EXCLUDE (hr_mean, hr_cv, spo2_mean, spo2_cv),
           coalesce(nullif(COLUMNS('_(mean|cv)$'), 0), avg(nullif(COLUMNS('_(mean|cv)$'), 0)) OVER (PARTITION BY patient_id))
    FROM from_session
)
SELECT *, CASE WHEN row_number() OVER visit <= 2 THEN 0
               ELSE lag(COLUMNS('(.*systole|ufrate|effectivebf|.*_mean)'), 1) OVER visit
                  - lag(COLUMNS('(.*systole|ufrate|effectivebf|.*_mean)'), 2) OVER visit END AS 'delta_\1'
FROM from_patient WINDOW visit AS (PARTITION BY patient_id, session_date ORDER BY second_of_day)

-- uses: dialysis_readings
WITH measurements AS (
    SELECT * FROM dialysis_readings WHERE feed = 'pressure' AND systole IS NOT NULL
), grid AS (
    SELECT patient_id, session_date, second_of_day, ufrate, effectivebf,
           lag(second_of_day, 1, 0) OVER (PARTITION BY patient_id, session_date ORDER BY second_of_day) AS since,
           (SELECT CASE WHEN g.second_of_day <= min(m.second_of_day) THEN min(m.second_of_day) END FROM measurements m
            WHERE (m.patient_id, m.session_date) = (g.patient_id, g.session_date)) AS first_second,
           (SELECT min(m.second_of_day) FROM measurements m
            WHERE (m.patient_id, m.session_date) = (g.patient_id, g.session_date) AND m.second_of_day > g.second_of_day)
               AS next_second
    FROM dialysis_readings g WHERE feed = 'machine'
), worn AS (
    SELECT g.patient_id, g.session_date, g.second_of_day, avg(hr) AS hr_mean, stddev_pop(hr) / nullif(avg(hr), 0) AS hr_cv,
           avg(spo2) AS spo2_mean, stddev_pop(spo2) / nullif(avg(spo2), 0) AS spo2_cv
    FROM grid g JOIN dialysis_readings w USING (patient_id, session_date)
    WHERE feed = 'wearable' AND w.second_of_day >= since AND w.second_of_day < g.second_of_day GROUP BY 1, 2, 3
)
SELECT g.patient_id, g.session_date, g.second_of_day, g.ufrate, g.effectivebf, m.second_of_day AS measure_second,
       m.systole, m.diastolic, m.pulserate,
       (SELECT arg_max(p.systole, p.second_of_day) FROM measurements p
        WHERE (p.patient_id, p.session_date) = (g.patient_id, g.session_date)
          AND p.second_of_day < coalesce(m.second_of_day, 86400)) AS previous_systole,
       hr_mean, hr_cv, spo2_mean, spo2_cv
FROM grid g
LEFT JOIN worn USING (patient_id, session_date, second_of_day)
LEFT JOIN measurements m ON m.patient_id = g.patient_id AND m.session_date = g.session_date
                        AND m.second_of_day = coalesce(first_second, next_second)

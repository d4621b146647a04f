-- uses: dialysis_fill_and_deltas
SELECT patient_id, session_date, measure_second, count(*) AS readings,
       (repeat([[0, 0, 0, 0, 0, 0]], 6) || list(
           [coalesce(x, 0) FOR x IN [previous_systole, delta_previous_systole, ufrate, effectivebf, hr_mean, spo2_mean]]
           ORDER BY second_of_day))[-6:] AS history,
       max((previous_systole - systole >= 20)::INT) AS hypotension
FROM dialysis_fill_and_deltas GROUP BY 1, 2, 3

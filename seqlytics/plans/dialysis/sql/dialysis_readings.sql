WITH texts AS (
    SELECT record_id, machine, trim(regexp_replace(COLUMNS(* EXCLUDE (record_id, machine)), '[\x{FEFF}"]', '', 'g'), ' ')
    FROM (SELECT * EXCLUDE (pressure, wearable), pressure.*, wearable.* FROM dialysis_records)
), dated AS (
    SELECT * EXCLUDE (source_file, daidate),
           CASE WHEN feed = 'wearable' THEN string_split(source_file, '/')[-1][14:20] ELSE daidate END AS day_code
    FROM texts
), numbers AS (
    SELECT record_id, feed, machine, diastolic = '' AS no_diastolic,
           TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (record_id, feed, machine)), '^(\d{1,18})(\.\d+)?$', 1) AS BIGINT)
    FROM dated
)
SELECT feed, patient_no AS patient_id, try_strptime((day_code + 19110000)::VARCHAR, '%Y%m%d')::DATE AS session_date,
       CASE WHEN daitime < 240000 AND daitime // 100 % 100 < 60 AND daitime % 100 < 60
            THEN (daitime // 10000 * 3600 + daitime // 100 % 100 * 60 + daitime % 100)::INT END AS second_of_day,
       record_id, systole, mean_pressure, CASE WHEN no_diastolic THEN 68 ELSE diastolic END AS diastolic, pulserate, spo2, hr,
       CASE WHEN isfinite(machine.ufrate) THEN machine.ufrate END AS ufrate,
       CASE WHEN isfinite(machine.effectivebf) THEN machine.effectivebf END AS effectivebf, machine
FROM numbers
WHERE feed IN ('pressure', 'machine', 'wearable') AND patient_id IS NOT NULL AND session_date IS NOT NULL
  AND second_of_day IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY feed, patient_id, session_date, second_of_day)

WITH sends AS (SELECT *, CASE WHEN isfinite(age) THEN age END AS known FROM mail_sends)
SELECT row_id, known IS NULL AS was_missing,
       known + attr_1 + attr_2 + attr_3 IS NOT NULL AND mail_domain IS NOT NULL AS complete,
       CASE WHEN coalesce(known, 0) <= 15 THEN 0 WHEN known < 118 THEN least(known, 65) ELSE known END AS age_clamped,
       coalesce(known, avg(known) OVER ()) AS age_by_mean, coalesce(known, median(known) OVER ()) AS age_by_median,
       coalesce(known, (SELECT known FROM sends GROUP BY known ORDER BY count(known) DESC, known LIMIT 1)) AS age_by_mode
FROM sends

-- Dated observations per day and category, and those without a known patient or a code.
SELECT timezone('UTC', date_ts)::DATE AS observation_date, trim(category, ' ') AS category, count(*) AS records,
       count(*) - count(patient_id) AS orphans, count(*) - count(code) AS null_codes
FROM raw_observations LEFT JOIN slv_patients ON patient = patient_id
WHERE date_ts IS NOT NULL
GROUP BY 1, 2

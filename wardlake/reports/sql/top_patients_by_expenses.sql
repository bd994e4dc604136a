-- The ten patients with the highest lifetime expenses.
SELECT patient_id, first_name, last_name, healthcare_expenses
FROM slv_patients
ORDER BY 4 DESC, 1
LIMIT 10

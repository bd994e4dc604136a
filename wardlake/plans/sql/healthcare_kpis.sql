-- The seven headline figures.
SELECT 'Total Patients' AS kpi_name, count(*)::DOUBLE AS kpi_value FROM slv_patients
UNION ALL SELECT 'Total Encounters', count(*) FROM slv_encounters
UNION ALL SELECT 'Total Conditions', count(*) FROM slv_conditions
UNION ALL SELECT 'Total Medications', count(*) FROM slv_medications
UNION ALL SELECT 'Total Procedures', count(*) FROM slv_procedures
UNION ALL SELECT 'Total Immunizations', count(*) FROM slv_immunizations
UNION ALL SELECT 'Total Healthcare Cost', ifnull(round(sum(total_claim_cost), 2), 0) FROM slv_encounters

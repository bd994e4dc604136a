-- The latest row of each non-blank id, standardized.
SELECT id AS patient_id, birthdate AS birth_date, deathdate AS death_date, first_name, middle_name, last_name,
       marital AS marital_status, trim(race, ' ') AS race, ethnicity, upper(trim(gender, ' ')) AS gender,
       city, upper(trim(state, ' ')) AS state, county, zip AS zip_code, lat AS latitude, lon AS longitude,
       healthcare_expenses, healthcare_coverage, income, batch_id AS _batch_id
FROM patient_deliveries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1

-- A version per patient for each delivery in which residence or marital status differs from the one before.
WITH states AS (
    SELECT id AS patient_id, marital AS marital_status, city, upper(trim(state, ' ')) AS state, county,
           zip AS zip_code, batch_id
    FROM patient_deliveries
), starts AS (
    SELECT *
    FROM states
    QUALIFY [marital_status, city, state, county, zip_code] IS DISTINCT FROM
            lag([marital_status, city, state, county, zip_code]) OVER (PARTITION BY patient_id ORDER BY batch_id)
)
SELECT patient_id, (row_number() OVER history)::INTEGER AS version, marital_status, city, state, county, zip_code,
       batch_id AS valid_from_batch, lead(batch_id) OVER history AS valid_to_batch,
       valid_to_batch IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY patient_id ORDER BY batch_id)

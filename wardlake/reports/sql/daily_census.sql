-- Stays that begin, end or are in progress on each day of the date dimension.
WITH spans AS (
    SELECT timezone('UTC', admitted)::DATE AS first_day, timezone('UTC', discharged)::DATE AS last_day
    FROM inpatient_stays
), days AS (
    SELECT unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS full_date
)
SELECT full_date, count(*) FILTER (first_day = full_date) AS admissions,
       count(*) FILTER (last_day = full_date) AS discharges, count(first_day) AS census
FROM days LEFT JOIN spans ON full_date BETWEEN first_day AND last_day
GROUP BY ALL

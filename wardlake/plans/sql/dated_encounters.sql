-- Encounters that start within the date dimension, with their year and month in UTC.
SELECT *, year(started)::INTEGER AS year, month(started)::INTEGER AS month, monthname(started) AS month_name
FROM (SELECT *, timezone('UTC', start_datetime) AS started FROM slv_encounters)
WHERE year(started) BETWEEN 2010 AND 2030

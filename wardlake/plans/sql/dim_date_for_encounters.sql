-- Every day of the years in which encounters start, or of 2010 to 2030 if none does.
WITH years AS (
    SELECT coalesce(min(year(timezone('UTC', start_datetime))), 2010) AS first_year,
           coalesce(max(year(timezone('UTC', start_datetime))), 2030) AS last_year
    FROM slv_encounters
), days AS (
    SELECT unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years
)
SELECT d AS full_date, strftime(d, '%Y%m%d')::INTEGER AS date_key, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
       week(d)::INTEGER AS week_of_year, day(d)::INTEGER AS day, dayofweek(d)::INTEGER + 1 AS day_of_week,
       dayname(d) AS day_name
FROM days

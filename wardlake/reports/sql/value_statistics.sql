-- The numeric observation values per code and unit.
SELECT observation_code, units, count(*) AS records, count(number) AS numeric_records, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value, stddev_samp(number) AS stddev_value
FROM (
    SELECT *,
           if(observation_value SIMILAR TO ' *[+-]?\d+(\.\d+)? *', observation_value::DOUBLE, NULL) AS number
    FROM slv_observations
)
GROUP BY ALL

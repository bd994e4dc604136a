-- The landed patient lines in the declared types.
SELECT file_name, texts[1] AS id, dates[2] AS birthdate, dates[3] AS deathdate, texts[4] AS ssn, texts[5] AS drivers,
       texts[6] AS passport, texts[7] AS prefix, texts[8] AS first_name, texts[9] AS middle_name,
       texts[10] AS last_name, texts[11] AS suffix, texts[12] AS maiden, texts[13] AS marital, texts[14] AS race,
       texts[15] AS ethnicity, texts[16] AS gender, texts[17] AS birthplace, texts[18] AS address, texts[19] AS city,
       texts[20] AS state, texts[21] AS county, texts[22] AS zip, doubles[23] AS lat, doubles[24] AS lon,
       doubles[25] AS healthcare_expenses, doubles[26] AS healthcare_coverage, integers[27] AS income
FROM landed_fields
WHERE feed = 'patients'

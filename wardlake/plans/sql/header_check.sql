-- Whether each landed file starts with the declared names, and how many data lines follow.
WITH declared AS (
    SELECT 'patients' AS feed,
           'id,birthdate,deathdate,ssn,drivers,passport,prefix,first,middle,last,suffix,maiden,marital,race,ethnicity,'
           || 'gender,birthplace,address,city,state,county,zip,lat,lon,healthcare_expenses,healthcare_coverage,income'
           AS header
    UNION ALL
    SELECT 'encounters',
           'id,start,stop,patient,organization,provider,payer,encounterclass,code,description,base_encounter_cost,'
           || 'total_claim_cost,payer_coverage,reasoncode,reasondescription'
), files AS (
    SELECT feed, file_name, list(line_text ORDER BY line_no) FILTER (trim(line_text, ' ') <> '') AS lines
    FROM landing_lines
    GROUP BY ALL
)
SELECT feed, file_name, coalesce(lower(lines[1]) = header AND strlen(lines[1]) = strlen(header), false) AS header_ok,
       coalesce(len(lines) - 1, 0) AS data_lines
FROM files JOIN declared USING (feed)

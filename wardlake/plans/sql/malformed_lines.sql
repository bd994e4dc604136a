-- Landed lines with the wrong number of fields, or with a value that does not parse.
SELECT file_name, line_no, line_text,
       CASE
           WHEN len(texts) <> if(feed = 'patients', 27, 15) THEN 'field_count'
           WHEN feed = 'patients' AND list_count(texts[2:3]) + list_count(texts[23:27])
               > list_count(dates[2:3]) + list_count(doubles[23:26]) + list_count(integers[27:27]) THEN 'bad_value'
           WHEN feed = 'encounters' AND list_count(texts[2:3]) + list_count(texts[11:13])
               > list_count(times[2:3]) + list_count(doubles[11:13]) THEN 'bad_value'
       END AS reason
FROM landed_fields
WHERE feed IN ('patients', 'encounters') AND reason IS NOT NULL

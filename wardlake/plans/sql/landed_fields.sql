-- The data lines of the landed files, split into fields, and each field read as each type.
WITH data_lines AS (
    SELECT *
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY feed, file_name)
), split AS (
    SELECT *, [nullif(trim(f, '"'), '') FOR f IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS texts
    FROM data_lines
)
SELECT *,
       [if(f SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(f AS DATE), NULL) FOR f IN texts] AS dates,
       [if(f SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?', TRY_CAST(f AS TIMESTAMPTZ), NULL)
        FOR f IN texts] AS times,
       [if(f SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity', TRY_CAST(f AS DOUBLE), NULL)
        FOR f IN texts] AS doubles,
       [if(f SIMILAR TO '[+-]?\d+', TRY_CAST(f AS INTEGER), NULL) FOR f IN texts] AS integers
FROM split

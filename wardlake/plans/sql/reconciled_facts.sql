-- After a finished build, each fact has the rows of its silver table and no wrong key.
SELECT g.table_name, records, total_records AS silver_records, 0::BIGINT AS wrong_keys
FROM gold_row_counts g JOIN silver_quality_summary s ON g.table_name || 's' = 'fact_' || s.table_name

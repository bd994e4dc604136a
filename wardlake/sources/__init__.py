"""Feed definitions and readers for CSV files, Parquet extracts and unparsed lines."""

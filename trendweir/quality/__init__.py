"""Data quality audits for silent ETL issues: missing data, schema drift and misparsed values."""

"""Sources the monitor reads: Parquet folders, JDBC tables and CSV exports."""

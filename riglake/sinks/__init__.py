"""Writers that commit Parquet output atomically, without overwriting or deleting existing data."""

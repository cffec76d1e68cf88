"""Reading and writing tables: Parquet, CSV, and raw CSV lines delivered as text."""

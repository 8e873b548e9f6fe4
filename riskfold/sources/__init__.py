"""Table contracts, readers (Parquet, delimited text) and writers."""

"""Reading, writing and publishing Parquet tables."""

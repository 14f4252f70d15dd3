"""Event sources: Parquet feeds, text files and message topics."""

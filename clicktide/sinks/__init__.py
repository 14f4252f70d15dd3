"""Output sinks: Parquet directories with idempotent writes."""

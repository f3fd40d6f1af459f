"""Table scans and sinks: Parquet tables, published zones, the raw archive."""

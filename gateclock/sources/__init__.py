"""I/O for CSV deliveries, Parquet tables, persisted results and scratch storage."""

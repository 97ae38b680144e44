"""Storage layer: versioned Parquet tables and scratch space on shared storage."""

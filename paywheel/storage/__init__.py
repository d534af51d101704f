"""Storage layer: versioned Parquet tables, warehouse directories and shared scratch space."""

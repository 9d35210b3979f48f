"""Writers: CSV export and stored Parquet tables (append, partition
replacement, key-wise merge)."""

"""I/O for raw files, Parquet tables and the shared scratch directory."""

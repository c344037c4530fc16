"""Data I/O: table schemas, Parquet and CSV sources, and versioned output folders."""

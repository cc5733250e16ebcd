"""Data sources and sinks: CSV files, tables, snapshots and job progress ledgers."""

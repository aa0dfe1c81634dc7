"""Data sources: input table directories, incremental deliveries and CSV exports."""

"""Data I/O: source definitions, CSV files, stored tables and the catalog."""

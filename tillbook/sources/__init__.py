"""Data I/O: source layouts, CSV files, versioned tables and scratch storage."""

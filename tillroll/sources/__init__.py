"""Data I/O: schema definitions, source tables, CSV exports and persisted results."""

"""Data ingestion: importing exports, auditing tables, and storing cleaned copies."""

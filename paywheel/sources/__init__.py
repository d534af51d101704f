"""Data sources: files, catalog tables, external databases and plain text."""

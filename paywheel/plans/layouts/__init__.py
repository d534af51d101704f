"""Schema validation, drift detection and column mapping suggestions for previewed extracts."""

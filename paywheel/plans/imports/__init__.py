"""Preview, validate and load the payroll extracts."""

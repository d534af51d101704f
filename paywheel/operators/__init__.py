"""Generic DataFrame transformations with no payroll-specific logic. Column names are passed as parameters."""

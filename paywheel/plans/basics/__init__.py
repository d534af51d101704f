"""Standalone jobs for the basic SQL operations used in the payroll cycle."""

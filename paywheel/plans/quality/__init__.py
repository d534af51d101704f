"""Checks on the loaded payroll: its keys, its registrations and its payments."""

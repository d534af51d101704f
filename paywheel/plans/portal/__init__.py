"""Transparency portal datasets: the published payroll, totals and statistics."""

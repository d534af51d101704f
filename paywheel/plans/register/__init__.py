"""Sync the employee register with the personnel system and analyse its records."""

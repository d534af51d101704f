"""Forecasting and anomaly detection models for validating a load before manual review."""

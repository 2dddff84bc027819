"""Metrics and panels for the fraud dashboard."""

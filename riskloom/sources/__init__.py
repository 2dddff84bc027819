"""Readers and writers for input tables, CSV deliveries, versioned tables and saved models."""

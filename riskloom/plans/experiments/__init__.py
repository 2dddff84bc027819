"""Training, tuning, comparing and explaining models."""

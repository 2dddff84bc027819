"""Data-quality checks on deliveries, feeds and scores."""

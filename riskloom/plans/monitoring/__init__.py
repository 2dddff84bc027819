"""Evaluation and monitoring of deployed models using their logged scores."""

"""Training, scoring, evaluation and explainability for fraud models."""

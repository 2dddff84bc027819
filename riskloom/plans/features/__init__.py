"""Model inputs, behavioural features and training sets."""

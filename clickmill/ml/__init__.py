"""Purchase classifier: feature encoding, training, tuning, metrics and model versioning."""

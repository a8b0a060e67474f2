"""Team ratings and machine learning models."""

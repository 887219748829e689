"""Training, loading, inference and calibration for sentiment models."""

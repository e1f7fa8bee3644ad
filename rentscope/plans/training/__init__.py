"""Training, comparing and tuning rent models."""

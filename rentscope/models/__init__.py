"""Training, tuning, registration and inference for rent models."""

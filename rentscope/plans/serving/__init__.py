"""Batch processing of prediction service requests."""

"""Flat listing tables for analysis and model training."""

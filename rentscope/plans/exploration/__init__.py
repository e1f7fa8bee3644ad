"""Exploratory statistics of the listing store."""

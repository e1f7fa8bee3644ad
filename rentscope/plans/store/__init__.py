"""Listing store maintenance: bulk loads and edits."""

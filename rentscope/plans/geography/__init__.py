"""Points of interest and administrative boundaries."""

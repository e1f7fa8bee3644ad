"""Model performance, drift and data quality monitoring, and the related dashboard panels."""

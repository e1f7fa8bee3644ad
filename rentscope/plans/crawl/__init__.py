"""Crawl planning and ingestion of crawl responses into the listing store."""

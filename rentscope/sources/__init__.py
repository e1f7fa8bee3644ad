"""Readers and writers: explicit schemas, append-only stores, CSV, JSON documents, GeoJSON and photos."""

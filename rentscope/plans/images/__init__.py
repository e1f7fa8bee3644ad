"""Listing photos: manifests, samples, embeddings, labels and clusters."""

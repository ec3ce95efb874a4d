"""Cluster runtime utilities: session setup, shared storage, concurrency and size-based tuning."""

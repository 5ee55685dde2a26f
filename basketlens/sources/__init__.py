"""Readers, writers and ingestion jobs for order-line data."""

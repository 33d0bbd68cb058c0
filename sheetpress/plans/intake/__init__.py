"""Ingestion of uploads, their cells, and the answers and records derived from them."""

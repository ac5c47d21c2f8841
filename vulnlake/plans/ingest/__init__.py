"""Ingestion of advisory feeds into persisted tables."""

"""Unsupervised analysis of advisories: components, clustering and anomaly detection."""

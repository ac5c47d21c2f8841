"""Exploratory analysis of the stored advisories."""

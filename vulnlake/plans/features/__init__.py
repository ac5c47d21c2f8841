"""Feature tables for advisories and code."""

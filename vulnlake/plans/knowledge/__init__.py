"""CWE knowledge base and indexes built from advisories."""

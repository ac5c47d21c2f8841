"""Fitted feature transformers and models. Training uses MLlib wherever it provides the algorithm."""

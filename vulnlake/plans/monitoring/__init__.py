"""Evaluation metrics and decisions for deployed models, computed from their score logs."""

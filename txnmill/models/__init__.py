"""Fraud models trained on the engineered features, and feature importance evaluation."""

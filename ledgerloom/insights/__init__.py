"""Approximate aggregates, graph metrics and ML models that supplement the published metrics."""

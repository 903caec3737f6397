"""Hourly project, issuer and market-wide metrics, and the graphs and tables built from them."""

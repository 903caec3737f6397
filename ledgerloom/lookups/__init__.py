"""Precompute lookup service responses in batch for all tokens and accounts."""

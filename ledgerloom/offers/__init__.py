"""Offers table maintenance: type casting, change merging, amount conversion and repairs."""

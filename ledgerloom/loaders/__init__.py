"""Load raw responses from external services into flat tables."""

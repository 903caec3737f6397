"""Consistency checks between ledger tables, and reconciliation against external services."""

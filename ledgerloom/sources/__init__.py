"""Readers for input tables and files, always using explicit schemas."""

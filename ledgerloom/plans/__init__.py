"""Hourly pipelines that run jobs in dependency order and can resume after an interruption."""

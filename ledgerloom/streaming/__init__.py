"""Incrementally update the stored summaries as offers, accepts and burns arrive.

Rows may arrive days late, duplicated or out of order, and none may be dropped, so no stream uses
a watermark. Every update is idempotent, so restarting from a checkpoint gives exactly-once results.
"""

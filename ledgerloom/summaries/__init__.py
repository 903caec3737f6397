"""Per-token summaries of price, volume, sales and burns, rebuilt in batch."""

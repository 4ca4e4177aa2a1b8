"""Structured Streaming jobs over an arriving ledger and arriving model answers."""

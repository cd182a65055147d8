"""Incremental jobs over arriving ledger lines and uploads."""

"""Saved runs: settings, results, and their upkeep."""

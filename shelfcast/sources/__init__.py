"""Readers of landed tables and uploaded files."""

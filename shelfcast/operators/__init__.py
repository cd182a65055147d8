"""DataFrame operators of the inventory analysis."""

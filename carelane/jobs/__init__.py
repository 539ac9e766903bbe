"""Warehouse-wide jobs: the daily refresh and the full rebuild."""

"""Readers for staging tables, CSV extracts and workbooks, and the warehouse that stores results."""

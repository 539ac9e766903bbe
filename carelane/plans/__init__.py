"""Warehouse models: lookups, intermediate views and fact tables, as lazy DataFrames."""

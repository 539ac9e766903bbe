"""Structured Streaming jobs that incrementally update warehouse tables as files and rows arrive.

Records can arrive weeks late and must not be dropped, so watermarks cannot be used to evict
entries from a state store. State is kept in warehouse tables instead, and each micro-batch
recomputes and writes only the affected keys.
"""

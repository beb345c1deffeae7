"""Readers of the input tables, upload classification and table profiling."""

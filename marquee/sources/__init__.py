"""Readers of the input tables, landed snapshot files and price pages; table sinks."""

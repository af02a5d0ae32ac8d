"""Continuous refresh of the report tables from snapshot files as they land."""

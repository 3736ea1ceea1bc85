"""Readers and writers for the catalog, its export and the activity logs."""

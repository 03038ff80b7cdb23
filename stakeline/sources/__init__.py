"""Readers and writers for landing tables, JSON, the snapshot store, outputs and keyed tables."""

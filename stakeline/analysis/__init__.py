"""Descriptive analyses of the panel and its underlying rosters."""

"""Ownership network analysis: chains, holding hierarchies, communities and similar pairs."""

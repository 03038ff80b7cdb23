SELECT * FROM resolve_sources

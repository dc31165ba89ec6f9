"""I/O for input tables, landed documents, the store and published outputs."""

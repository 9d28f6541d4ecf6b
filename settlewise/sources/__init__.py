"""Table schemas, readers, writers and connectors."""

"""DataFrame transformations for searching, aggregating, indexing and applying changes."""

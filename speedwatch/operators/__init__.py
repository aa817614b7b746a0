"""DataFrame-to-DataFrame operators: detection, documents, registry, map, trends and series."""

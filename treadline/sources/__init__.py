"""Schema definitions, table readers, table storage and raw feed parsers."""

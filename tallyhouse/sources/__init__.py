"""Table I/O: schema definitions, versioned Parquet directories and CSV."""

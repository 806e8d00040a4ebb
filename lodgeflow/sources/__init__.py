"""Table schemas, readers and writers for catalog, Parquet and JDBC storage."""

"""Schema definitions, readers and writers for Parquet tables, delimited files and JDBC."""

"""Read feeds, files and databases, and store tables as Parquet directories."""

"""Table sources and sinks: Parquet directories, databases, the landing area and the warehouse."""

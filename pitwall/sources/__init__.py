"""Sources and sinks: input tables, topics, the bronze folder and updatable Parquet tables."""

"""Table sources and sinks: Parquet tables, landing JSON files and the load ledger."""

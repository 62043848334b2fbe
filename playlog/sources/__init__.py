"""Reading and writing the history: Parquet tables, JSON exports, landing folders."""

"""Data sources and sinks: CSV files, databases and the warehouse."""

"""Data sources and sinks: tables, landing folders, topics, databases and receivers."""

"""Data sources and sinks: files, the data lake, message topics and the warehouse."""

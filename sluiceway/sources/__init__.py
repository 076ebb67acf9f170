"""Data sources and sinks: files, versioned directories, catalog tables and databases."""

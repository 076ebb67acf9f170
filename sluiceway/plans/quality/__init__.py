"""Data quality reports on source records: profiling, missing values, duplicates and drift."""

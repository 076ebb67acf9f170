"""Stage car listings once, then write them to CSV files or typed tables, split by condition."""

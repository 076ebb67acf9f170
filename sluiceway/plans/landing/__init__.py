"""Read, validate, profile and load files from the landing directory."""

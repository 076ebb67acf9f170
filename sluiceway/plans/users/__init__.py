"""The users table: insert statements with defaults, constraints and generated keys."""

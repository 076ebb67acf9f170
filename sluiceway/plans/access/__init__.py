"""Audits of accounts, role grants and the access log. This package does not enforce access control."""

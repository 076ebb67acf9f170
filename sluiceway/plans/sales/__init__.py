"""Customers and their purchases: cleaning, publishing, joining and reporting."""

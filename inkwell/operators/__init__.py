"""Reusable relational building blocks expressed with the DataFrame API."""

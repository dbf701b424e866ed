"""Reusable DataFrame operators, independent of any one table."""

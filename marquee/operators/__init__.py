"""Reusable DataFrame operators: leaders per group, trends, dispersion."""

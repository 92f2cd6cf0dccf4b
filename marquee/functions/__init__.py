"""Column helpers for list, date, text and exact numeric handling."""

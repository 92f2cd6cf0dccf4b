"""The catalog's views and analyses as DataFrame functions."""

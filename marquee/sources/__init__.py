"""Reading catalog tables and export files, writing tables."""

"""Jobs that keep catalog tables current from streams of changes and exports."""

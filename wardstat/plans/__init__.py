"""Domain jobs built from the landed tables."""

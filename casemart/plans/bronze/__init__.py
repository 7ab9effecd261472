"""Parse and flatten delivered JSON files into the eight bronze tables."""

"""The star schema: dimensions, bridges and facts built from the bronze tables."""

"""Models trained on the reviews and the catalog."""

"""Machine learning models trained on post titles and counts."""

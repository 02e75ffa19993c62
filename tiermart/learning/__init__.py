"""Machine learning models trained on the cleansed tables."""

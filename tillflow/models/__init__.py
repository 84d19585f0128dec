"""Machine learning models trained on the shop's data."""

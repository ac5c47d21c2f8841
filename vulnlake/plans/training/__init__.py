"""Training, comparing and saving classifiers."""

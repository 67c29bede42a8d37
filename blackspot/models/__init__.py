"""Severity and high-risk classifiers: encoding, training, evaluation and experiments."""

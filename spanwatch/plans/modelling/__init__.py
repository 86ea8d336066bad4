"""Classifier training, tuning, evaluation and inference."""

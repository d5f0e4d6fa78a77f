"""Data-parallel training and scoring of digit classifiers."""

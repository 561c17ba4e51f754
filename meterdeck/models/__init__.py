"""Fare, duration and demand models, with utilities for data splitting, training and evaluation."""

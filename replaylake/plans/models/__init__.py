"""Ratings, predictions, clusters and estimates."""

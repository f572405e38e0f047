"""Reusable DataFrame operators the reports are assembled from."""
